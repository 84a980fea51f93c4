"""Readers and parsers for LibSVM lines, text files and stored tables."""
