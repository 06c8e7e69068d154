"""Structured Streaming jobs that keep the log, statistics, likes and answers current."""
