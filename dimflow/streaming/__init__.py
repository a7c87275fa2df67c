"""Structured Streaming jobs: triggered change-log ingest and the streaming silver load."""
