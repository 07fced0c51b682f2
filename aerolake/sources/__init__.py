"""Readers, writers, catalog registration and ingest of landed feeds."""
