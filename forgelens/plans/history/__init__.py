"""Persistent history tables merged from overlapping snapshots, and changes between consecutive snapshots."""
