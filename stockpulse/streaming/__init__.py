"""Streaming ingest and live stock positions."""
