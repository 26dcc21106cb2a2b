"""Structured Streaming jobs over session export files as they arrive."""
