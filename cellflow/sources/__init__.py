"""Sources and sinks: Parquet tables, delimited text lines, text and key-value files,
atomically published table versions, and relational databases over JDBC."""
