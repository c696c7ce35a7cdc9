"""Structured Streaming jobs over landing events and object versions."""
