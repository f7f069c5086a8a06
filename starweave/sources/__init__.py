"""Readers, parsers, sinks and stored tables."""
