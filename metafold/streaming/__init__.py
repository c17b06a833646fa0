"""Structured Streaming versions of ingestion, session maps and value counts."""
