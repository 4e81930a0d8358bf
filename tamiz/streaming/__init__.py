"""Structured Streaming file sources and idempotent sinks."""
