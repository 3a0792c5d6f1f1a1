"""Company filings and hourly weather on Spark: ingest, model, test, score, monitor and serve."""

__version__ = "0.1.0"
