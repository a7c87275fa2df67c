"""Reading and writing tables: Parquet, typed CSV, JDBC; source audits (row counts,
constraint violations, freshness, redeliveries)."""

from dimflow.sources.files import csv_load, csv_write, load_row_counts, table_scan, table_write

__all__ = ["csv_load", "csv_write", "load_row_counts", "table_scan", "table_write"]
