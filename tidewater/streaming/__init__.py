"""Structured Streaming jobs and stateful stream processors."""
