"""Batch jobs. Each reads stored tables, writes its results and is safe to rerun after a failure."""
