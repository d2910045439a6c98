"""Sales data sources: CSV files, a message topic and branch drop folders."""
