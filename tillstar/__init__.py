"""Retail sales analytics on Apache Spark: reports, revenue-drop alerts, planning and ingestion."""

__version__ = "0.1.0"
