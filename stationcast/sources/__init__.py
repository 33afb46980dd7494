"""Readers and writers for tables with declared schemas, CSV files and versioned outputs."""
