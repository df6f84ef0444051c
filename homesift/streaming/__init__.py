"""Structured Streaming versions of the jobs, each with a checkpoint for exactly-once restarts."""
