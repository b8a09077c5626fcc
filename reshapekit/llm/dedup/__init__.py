"""Exact, near-duplicate and passage-level text deduplication."""
