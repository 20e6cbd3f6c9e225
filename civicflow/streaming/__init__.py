"""Structured Streaming over the landed raw layer."""
