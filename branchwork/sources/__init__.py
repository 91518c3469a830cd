"""Table sources and sinks: declared schemas, Parquet directories, databases and published releases."""
