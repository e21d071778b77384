"""Readers and writers: Parquet/JDBC table loading, CSV and Parquet sinks."""
