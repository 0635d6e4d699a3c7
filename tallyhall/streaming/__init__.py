"""Structured Streaming jobs whose output is independent of micro-batch boundaries, delivery order and restarts."""
