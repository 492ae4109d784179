"""Structured Streaming jobs that update tables incrementally as records arrive.

Each ``start_*`` function takes streaming DataFrames and a warehouse folder, and returns running queries.
When restarted on the same warehouse, a job resumes from its checkpoint without losing or duplicating rows.

No job uses a watermark. Commits can be pushed months late and some are dated 2099, so any watermark would
drop valid records. State therefore grows with the number of distinct keys, and is kept on disk in RocksDB.
"""
