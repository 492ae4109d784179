"""Medallion layers: Bronze ingests page files, Silver cleans the records and Gold aggregates them into reports."""
