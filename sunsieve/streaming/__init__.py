"""Structured Streaming versions of the jobs, committing each micro-batch exactly once."""
