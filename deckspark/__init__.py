"""Decklist, standings and match analytics for trading-card tournaments, on PySpark."""

__version__ = "0.1.0"
