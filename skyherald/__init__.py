"""Skyherald: aviation alert state, subscriber fan-out and delivery on Apache Spark."""

__version__ = "0.1.0"
