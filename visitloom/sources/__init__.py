"""Reading and writing tables: Parquet folders, the catalog and relational databases."""
