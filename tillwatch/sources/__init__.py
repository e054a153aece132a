"""Data sources: stored tables and message topics."""
