"""Readers and writers for logs, reports, feature files and stored tables."""
