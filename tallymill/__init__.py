"""Word counts, rating analytics, passenger classification and column rules on Apache Spark."""

__version__ = "0.1.0"
