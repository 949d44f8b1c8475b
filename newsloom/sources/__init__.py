"""Readers and writers for the landing zone, Parquet tables, the warehouse and SQL databases."""
