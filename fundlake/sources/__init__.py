"""Readers and writers: typed table scans, feed documents, profiles, exports."""

from fundlake.sources.tables import read_csv_dataset, read_table

__all__ = ["read_csv_dataset", "read_table"]
