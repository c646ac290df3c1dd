"""Structured Streaming jobs that keep the lake layers up to date as new data arrives."""
