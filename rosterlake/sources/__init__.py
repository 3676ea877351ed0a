"""Data sources and sinks: CSV folders, Parquet folders and streaming file feeds."""
