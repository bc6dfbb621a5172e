"""Structured Streaming jobs that keep review aggregates and the review store current."""
