"""Structured Streaming jobs that incrementally update audit results as data arrives."""
