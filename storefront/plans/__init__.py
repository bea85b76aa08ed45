"""Whole jobs: each reads the landing tables under a base path and returns its result.

Every job here is a function of ``(spark, data_dir)`` plus keyword parameters
with the defaults the reports use.  Where a job's answer can be stated in SQL,
the module also holds that SQL (DuckDB dialect, over views named after the
landing tables) as a constant ending in ``_SQL``; the tests run both and
compare them.
"""
