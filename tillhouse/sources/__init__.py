"""Schemas, input formats and incremental extraction for the four raw sources."""
