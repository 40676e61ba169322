"""Storage layer: scratch folders, merge-on-read Parquet tables, the raw snapshot and CSV reports."""
