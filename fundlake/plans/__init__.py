"""Named jobs: each reads the input tables from ``data_dir`` (a folder of
``<table>.parquet`` files) and returns a DataFrame. Jobs that store a table
write it under :func:`fundlake.runtime.source_scoped_path` and return the stored
rows read back.
"""
