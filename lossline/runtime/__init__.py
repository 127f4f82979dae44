"""Spark runtime utilities for jobs: file access, scratch tables, size checks and concurrency."""
