"""DataFrame-to-DataFrame warehouse transformations and their shared skew-safe helpers."""
