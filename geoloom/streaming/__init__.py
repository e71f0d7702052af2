"""Structured Streaming sources that replay stored data, and restart-safe sinks."""
