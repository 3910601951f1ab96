"""Readers and writers: Parquet, CSV, workbooks, the catalog, relational databases and JSON manifests."""
