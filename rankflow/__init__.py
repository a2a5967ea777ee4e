"""Ad ranking, visit attribution and response prediction on Apache Spark."""

__version__ = "0.1.0"
