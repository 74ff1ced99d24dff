"""Spark jobs for a rating service: data preparation, ingestion, drift monitoring, retraining and reporting."""

__version__ = "0.1.0"
