"""Scheduled end-to-end jobs: daily load, rebuild, monitor and dashboard."""
