"""Sources and sinks: Parquet tables, delimited files, word lists, vectors, JSON reports, JDBC."""
