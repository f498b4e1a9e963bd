"""Structured Streaming ingest of the raw sale-line feed."""
