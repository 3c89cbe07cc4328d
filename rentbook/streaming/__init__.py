"""Incremental variants of the batch jobs, on Structured Streaming."""
