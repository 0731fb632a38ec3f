"""Readers that load Parquet tables and CSV files as a feed: string columns plus each row's position in the input."""
