"""Structured Streaming: file sources, incremental table updates and backfills."""
