"""Batch jobs that keep the warehouse up to date. Each is safe to rerun after an interruption."""
