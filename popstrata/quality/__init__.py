"""Data quality profiling and audits."""
