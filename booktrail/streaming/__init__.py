"""Structured Streaming jobs over staged sales loads."""
