"""Schemas, readers, bronze loads, sinks and view publication."""
