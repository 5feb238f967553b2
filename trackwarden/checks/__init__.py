"""Declarative data quality checks: definitions, execution and failure storage."""
