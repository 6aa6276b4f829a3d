"""Batch jobs that combine operators with writes and logging."""
