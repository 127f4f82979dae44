"""Reusable DataFrame transformations. Those that accept ``by`` process each group independently in a single pass."""
