"""Runtime schema definitions and DataFrame schema validation."""
