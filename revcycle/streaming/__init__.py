"""Structured Streaming jobs over landing files and raw feed tables."""
