"""Structured Streaming jobs. Each run resumes from its checkpoint, processes all available data and stops."""
