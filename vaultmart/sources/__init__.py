"""Source readers for Parquet tables and directories of CSV files."""
