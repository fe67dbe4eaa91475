"""Readers, parsers, encoders and merges for the raw event tables."""
