"""Structured Streaming jobs that incrementally update tables and totals as filings arrive."""
