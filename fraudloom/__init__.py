"""Card-transaction warehousing and fraud analytics on Spark."""

__version__ = "0.1.0"
