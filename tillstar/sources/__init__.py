"""Table sources and sinks: Parquet folders, the warehouse and relational databases."""
