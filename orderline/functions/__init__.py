"""Reusable column expressions; all built-in Spark functions, no Python UDFs."""
