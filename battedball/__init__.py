"""Spark jobs that turn pitch and swing measurements into clean tables and outcome models."""

__version__ = "0.1.0"
