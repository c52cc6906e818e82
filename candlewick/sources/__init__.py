"""Readers of stored and landed tables, payload parsers and table writers."""
