"""Structured Streaming versions of the dedup, count and attribution models."""
