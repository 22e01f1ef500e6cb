"""Data sources and sinks: input tables, raw archives, the warehouse and scratch storage."""
