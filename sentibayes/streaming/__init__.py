"""Structured Streaming jobs: classify, count and train as corpus lines and reviews arrive."""
