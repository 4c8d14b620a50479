"""Structured Streaming jobs over the panel as it arrives."""
