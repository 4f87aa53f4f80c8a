"""Readers and writers for input tables, raw JSON batches, persisted tables and the manifest."""
