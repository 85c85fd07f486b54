"""Structured Streaming jobs that incrementally update Parquet tables as files arrive."""
