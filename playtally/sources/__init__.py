"""Data sources: Parquet directories, databases, staged CSV tables and landing files."""
