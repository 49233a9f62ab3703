"""Writers for Parquet zones, partitioned datasets, catalog tables and the load ledger."""
