"""Structured Streaming jobs: each starts a query that resumes from its checkpoint."""
