"""Readers and writers for the transit API, workbooks, CSV files, databases and stored tables."""
