"""Batch and streaming analytics for parking-lot sensor telemetry, on PySpark."""

__version__ = "0.2.0"
