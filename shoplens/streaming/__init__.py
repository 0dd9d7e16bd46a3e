"""Structured Streaming jobs: change-log document sync and continuous search answering."""
