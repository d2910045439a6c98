"""End-to-end jobs that run on recorded feed data. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write tables use a temporary warehouse, so they can test an operation or run an analysis without affecting
a real one. The `*_sql` modules compute the same results in DuckDB SQL for independent verification.
"""
