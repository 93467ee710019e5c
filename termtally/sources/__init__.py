"""Scans and sinks: stored tables, CSV interchange files, vocabulary text and the serving table."""
