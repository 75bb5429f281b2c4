"""Readers and writers for typed tables, raw delimited files and score files."""
