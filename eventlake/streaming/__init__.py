"""Structured Streaming jobs: continuous loads, running counts and late rows."""
