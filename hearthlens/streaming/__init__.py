"""Structured Streaming ingest of landed payloads and tracker rows."""
