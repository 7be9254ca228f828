"""Structured Streaming jobs over the crash report feed and landing folders."""
