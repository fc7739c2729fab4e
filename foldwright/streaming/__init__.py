"""Structured Streaming jobs. Each resumes from its own checkpoint and provides exactly-once results."""
