"""Structured Streaming jobs over append-only offer and page sources."""
