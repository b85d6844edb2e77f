"""A daily warehouse of instalment-collection reports, built on PySpark."""

__version__ = "0.2.0"
