"""Batch and streaming jobs for ingestion, cleaning, auditing and reporting on PySpark."""

__version__ = "0.1.0"
