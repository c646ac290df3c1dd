"""Metrics for the popularity and longevity dashboards."""
