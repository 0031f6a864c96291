"""Structured Streaming jobs. Each processes all available data, stops, and later resumes from its checkpoint."""
