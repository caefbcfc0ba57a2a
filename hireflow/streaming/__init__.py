"""Structured Streaming variants of the import and reports."""
