"""Readers and writers for input tables, text extracts, scratch tables and output tables."""
