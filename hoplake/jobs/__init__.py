"""Batch jobs that write their results to the lake and report the outcome."""
