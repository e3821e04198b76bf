"""Structured Streaming jobs that update layers incrementally as input arrives."""
