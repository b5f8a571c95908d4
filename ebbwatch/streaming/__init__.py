"""Structured Streaming entry points. Each resumes after a restart without data loss or duplicates."""
