"""Structured Streaming ingestion of the event log into the law tables."""
