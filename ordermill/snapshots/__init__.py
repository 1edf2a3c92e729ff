"""Write, read, compare and maintain Parquet snapshots versioned by run."""
