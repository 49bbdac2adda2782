"""Structured Streaming jobs over positions arriving as appended files."""
