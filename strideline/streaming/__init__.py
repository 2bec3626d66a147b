"""Structured Streaming versions of corpus ingest and upload classification."""
