"""Declared schemas, readers and writers for batch tables, streams, raw files and reports."""
