"""Spark SQL expression builders. Each takes a SQL expression string, usually a column name, and returns another."""
