"""Readers and writers: text deliveries, Parquet tables, versioned tables and scratch space."""
