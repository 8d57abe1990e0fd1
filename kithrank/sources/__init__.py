"""Sources and sinks: Parquet inputs, text files, catalog tables, databases and scratch tables."""
