"""Batch jobs that modify stored data: the weekly refresh, its steps, and merges."""
