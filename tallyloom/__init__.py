"""Tallyloom: batch, streaming and machine-learning analytics jobs for Apache Spark."""

__version__ = "0.1.0"
