"""Structured Streaming jobs that incrementally update warehouse tables from incoming feeds."""
