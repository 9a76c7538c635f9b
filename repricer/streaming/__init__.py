"""Structured Streaming versions of the detection and repricing jobs."""
