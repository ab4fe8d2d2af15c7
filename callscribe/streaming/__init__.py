"""Structured Streaming jobs over arriving recordings and stored transcripts."""
