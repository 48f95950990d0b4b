"""Storage for intermediate and final results as immutable Parquet files."""
