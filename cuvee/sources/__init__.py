"""Sources and sinks: Parquet tables, delimited files and catalog tables."""
