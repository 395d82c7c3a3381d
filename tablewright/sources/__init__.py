"""Readers and writers for Parquet directories, CSV files and JDBC tables; series generators."""
