"""Readers of the archive's tables and writers of the link store."""
