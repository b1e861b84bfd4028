"""Structured Streaming jobs that keep bronze, silver and the reports current."""
