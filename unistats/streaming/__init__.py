"""Structured Streaming jobs over the exam result feed."""
