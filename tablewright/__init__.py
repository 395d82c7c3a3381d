"""Relational database tools for Spark: SQL scripts, table changes, constraints and analytics."""

__version__ = "0.1.0"
