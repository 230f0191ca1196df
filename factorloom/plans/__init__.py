"""Distributed execution: lineage truncation, skew handling, matrix blocking and sharded search."""
