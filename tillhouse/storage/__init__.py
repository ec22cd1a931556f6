"""Storage layer: shared directories and Parquet tables with atomic commits."""
