"""Fraud analytics on a lender's emergency-contact graph, as Spark jobs."""

__version__ = "0.1.0"
