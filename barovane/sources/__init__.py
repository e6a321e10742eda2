"""Sources and sinks: archive files, topics, and the store's Parquet tables."""
