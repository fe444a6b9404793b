"""Catalog tables: definition, partitions, safe rewrites, compaction and statistics."""
