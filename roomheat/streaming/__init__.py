"""Structured Streaming jobs over the room-heat message topic."""
