"""Apache Spark analytics for a video service's viewing events."""

__version__ = "0.1.0"
