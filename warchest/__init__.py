"""Spark jobs for US campaign-finance bulk files: ingestion, models, dashboards, data quality checks and analytics."""

__version__ = "0.1.0"
