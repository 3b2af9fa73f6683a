"""Readers and writers for files, tables, uploaded CSV text and upsert tables."""
