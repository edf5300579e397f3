"""Structured Streaming jobs for the demand topics."""
