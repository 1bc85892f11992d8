"""Data sources and sinks: Parquet tables, JSON Lines, a database and RPC nodes."""
