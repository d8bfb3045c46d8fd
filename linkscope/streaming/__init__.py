"""Structured Streaming versions of the link and fetch jobs, restart-safe through checkpoints."""
