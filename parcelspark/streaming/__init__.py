"""Structured Streaming jobs: a live carrier scorecard and continuous request scoring."""
