"""Snapshot, model, validate and publish retail fuel price feeds with Spark."""

__version__ = "0.1.0"
