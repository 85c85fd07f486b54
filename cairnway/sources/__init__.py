"""CSV readers, Parquet writers, and CSV-to-Parquet conversion."""
