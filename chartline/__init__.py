"""Spark jobs that turn a multi-tenant clinical timeline into flat tables and reports."""

__version__ = "0.1.0"
