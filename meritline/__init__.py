"""Contributor reputation and topic expertise from Q&A forum dumps, on Apache Spark."""

__version__ = "0.1.0"
