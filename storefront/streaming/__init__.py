"""Incremental versions of the enrichment and the reports, on Structured Streaming.

Landing folders of Parquet files are read as streams (new files are picked up
in arrival order); the catalogue stays a static table.  Progress lives in a
checkpoint folder per query, so a stopped job resumes where it left off.
"""
