"""Transformations that parse provider data into typed rows without reading sources or writing to sinks."""
