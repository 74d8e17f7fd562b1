"""Sources and sinks: the raw export (Parquet, CSV files or CSV text lines)
and the stored warehouse tables."""
