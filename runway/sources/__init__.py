"""Sources and sinks: Parquet tables, staged CSV files, SQL views."""
