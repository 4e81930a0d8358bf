"""Tamiz provides Apache Spark pipelines for messy tabular data, from raw file ingestion to model evaluation."""

__version__ = "0.1.0"
