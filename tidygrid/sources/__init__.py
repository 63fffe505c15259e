"""Data sources and sinks: Parquet tables, Excel workbooks and relational databases."""
