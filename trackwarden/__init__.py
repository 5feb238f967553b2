"""A music-catalogue warehouse with data quality monitoring, built on PySpark."""

__version__ = "0.1.0"
