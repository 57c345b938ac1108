"""Market tick analytics on Spark: feed ingestion, signals, stores, candles and reports."""

__version__ = "0.1.0"
