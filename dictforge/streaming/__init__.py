"""Structured Streaming jobs that keep the latest state per key."""
