"""Batch jobs and queries, grouped by purpose."""
