"""Table storage: plain Parquet, CSV and text files on any Hadoop-compatible file system."""
