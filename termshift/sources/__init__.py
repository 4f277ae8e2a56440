"""Table sources and sinks: Parquet, published versions, backups, text and JDBC."""
