"""Readers and writers for Parquet, CSV, JDBC and job output directories."""
