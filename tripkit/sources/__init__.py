"""Readers: trip tables, CSV drops, Parquet lakes, catalog tables and JDBC."""
