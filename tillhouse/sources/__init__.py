"""Sales sources: Parquet tables, CSV files, relational databases and the point-of-sale feed."""
