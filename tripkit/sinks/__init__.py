"""Writers: Parquet and CSV folders, catalog tables, partitioned and clustered layouts."""
