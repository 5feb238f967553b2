"""Incremental jobs that merge later deliveries into existing tables."""
