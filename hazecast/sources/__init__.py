"""Readers and writers for CSV uploads, Parquet tables and versioned outputs."""
