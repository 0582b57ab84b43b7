"""Structured Streaming forms of the call-log ingest and the live reports."""
