"""Readers and writers: landing tables, CSV / JSON Lines / Parquet files, views, synthetic data."""

from storefront.sources.tables import read_table, table_path
from storefront.sources.storage import shared_dir, fresh_dir

__all__ = ["read_table", "table_path", "shared_dir", "fresh_dir"]
