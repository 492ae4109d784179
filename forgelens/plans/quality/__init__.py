"""Data quality reports: duplicates, invalid timestamps, gaps and inconsistencies between sources."""
