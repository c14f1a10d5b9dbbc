"""Structured Streaming versions of the per-message screening jobs."""
