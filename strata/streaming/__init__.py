"""Structured Streaming jobs that keep Silver tables and aggregates current."""
