"""Continuous feed ingest and incremental feature refresh (Structured Streaming)."""
