"""Spark jobs for the ML model lifecycle: data preparation, training, registration, scoring and monitoring."""

__version__ = "0.1.0"
