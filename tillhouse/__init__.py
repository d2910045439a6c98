"""Tillhouse: a retail sales warehouse on PySpark with a medallion (bronze, silver, gold) architecture."""

__version__ = "0.1.0"
