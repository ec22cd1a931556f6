"""Structured Streaming jobs that consume the feeds.

Corrections can arrive months late and must still be applied, so no watermark may drop them. Spark's state store holds
the latest version of each key. All other state lives in tables, where a batch touches only the files for its own keys.
"""
