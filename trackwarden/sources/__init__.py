"""Readers for input tables, delivered CSV files, lookups and archived result files."""
