"""Input sources: a folder of delimited extracts, or Parquet tables."""
