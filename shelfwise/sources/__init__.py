"""Schemas, the raw sale-line feed, lookup tables and table writers."""
