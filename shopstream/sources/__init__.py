"""Reading and writing the event topic and Parquet tables."""
