"""Schedulable jobs. Each can be rerun after an interruption without creating duplicates."""
