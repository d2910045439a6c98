"""Models trained on unified sales. Each scans its input several times, so pass a materialized table."""
