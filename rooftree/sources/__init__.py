"""Reading and writing CSV files and Parquet tables."""
