"""Sources and sinks: Parquet tables, CSV folders, JDBC tables and a path-based table store."""
