"""Readers and writers for landed JSON feeds, GeoJSON, Parquet tables and relational databases."""
