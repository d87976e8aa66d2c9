"""Structured Streaming jobs: live flow state and detection, and running attack counts."""
