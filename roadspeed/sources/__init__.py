"""Inputs: the feed's tables, message topics, text archives and header CSV files."""
