"""Readers and writers for crash tables and results."""
