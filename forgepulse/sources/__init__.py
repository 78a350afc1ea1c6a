"""Event data sources: the hourly source files, the data lake, and Parquet extracts of both."""
