"""Readers and writers: declared schemas, uploaded CSV files, JSON requests, Markdown policies and job outputs."""
