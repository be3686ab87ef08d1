"""Structured Streaming versions of change capture and catch-up."""
