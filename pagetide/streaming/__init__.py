"""Structured Streaming jobs. Each resumes from its progress directory on restart."""
