"""Readers for whole files, CSV, JSON Lines, inline tables and the feed archive."""
