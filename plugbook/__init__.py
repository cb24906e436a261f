"""Load, validate and report on electric-vehicle registrations with Apache Spark."""

__version__ = "0.1.0"
