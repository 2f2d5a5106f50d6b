"""Structured Streaming plumbing: atomic result stores and exactly-once batch commits."""
