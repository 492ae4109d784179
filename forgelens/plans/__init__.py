"""Batch jobs and reports.

Each module defines DataFrame transformations, followed by ``query_*`` entry points that take
``(spark, data_dir)`` and run them on a directory of input tables.
"""
