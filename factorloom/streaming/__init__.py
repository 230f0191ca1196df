"""Structured Streaming jobs that update tables and models exactly once per micro-batch."""
