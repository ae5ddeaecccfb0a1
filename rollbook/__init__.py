"""Workforce-history and school-enrolment analytics on Apache Spark."""

__version__ = "0.1.0"
