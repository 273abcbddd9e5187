"""Reading from and writing to storage: objects, archives, CSV, Parquet and the catalog."""
