"""Data sources and sinks: files, topics, scratch storage and snapshots."""
