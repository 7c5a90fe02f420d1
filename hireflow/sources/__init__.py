"""Sources and sinks: Parquet tables, CSV files, Avro backups and JSON exports."""
