"""Structured Streaming consumers that incrementally update tables from the message topics."""
