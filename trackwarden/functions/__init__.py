"""Spark SQL expression builders shared by models, checks and reports."""
