"""Readers of stored tables and landed text files, and report sinks."""
