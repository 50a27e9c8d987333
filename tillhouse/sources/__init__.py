"""Data sources and sinks: Parquet directories, CSV files, databases and the table store."""
