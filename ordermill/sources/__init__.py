"""Data sources and sinks: Parquet folders, databases and the catalog."""
