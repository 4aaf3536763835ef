"""Structured Streaming jobs over the interaction log: facts, windows, dedup and quarantine."""
