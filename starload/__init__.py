"""starload: turn delimited payment and chargeback feeds into a star-schema warehouse on Spark."""

__version__ = "0.1.0"
