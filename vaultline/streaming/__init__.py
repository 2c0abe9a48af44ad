"""Structured Streaming ingest into the vault."""
