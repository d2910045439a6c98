"""Orchestration of warehouse updates: which tables are read and written, and in what order."""
