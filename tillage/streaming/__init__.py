"""Structured Streaming versions of the catalogue and late-delivery jobs."""
