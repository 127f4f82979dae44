"""Batch jobs that read input paths, publish tables and a report to an output directory, and return their result."""
