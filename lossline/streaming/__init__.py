"""Structured Streaming jobs. Their results do not depend on arrival order, batch sizes or restarts."""
