"""Structured Streaming jobs over the bronze tables and the landed fetches."""
