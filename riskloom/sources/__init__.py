"""Read and write tables, reports and intermediate results on any Hadoop-compatible file system."""
