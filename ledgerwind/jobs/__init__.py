"""Batch jobs that connect operators to their output tables. Each job is safe to rerun."""
