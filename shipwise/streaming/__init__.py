"""Structured Streaming jobs over the weekly re-exports."""
