"""Structured Streaming jobs that ingest messages and files into tables."""
