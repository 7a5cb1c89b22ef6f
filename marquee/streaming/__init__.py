"""Restartable incremental jobs: Structured Streaming queries and day-by-day merges."""
