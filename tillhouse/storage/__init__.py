"""Storage layer: catalog tables backed by Parquet folders, and scratch space for running jobs."""
