"""Sources and sinks: export lines, Parquet tables and key/value text."""
