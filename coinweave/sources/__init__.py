"""Readers and writers: stored tables, the raw block feed, graph CSV files and reports."""
