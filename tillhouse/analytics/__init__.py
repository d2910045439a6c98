"""Reports over unified sales. Null or empty IDs, products and labels are treated as unknown.

Several reports scan their input more than once, so pass a materialized table to avoid recomputation.
"""
