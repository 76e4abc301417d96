"""Audience analytics and catalog publishing for a video service, on Apache Spark."""

__version__ = "0.1.0"
