"""Data quality metrics, freshness checks, alerting, anomaly detection and monitoring log analysis."""
