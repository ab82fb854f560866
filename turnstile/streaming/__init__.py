"""Structured Streaming jobs that update tables as feed data arrives."""
