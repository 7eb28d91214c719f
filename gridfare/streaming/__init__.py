"""Structured Streaming jobs: continuous counts and fares, and the live serving table."""
