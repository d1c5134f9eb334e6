"""Readers of delivered receipts, landing files and supplied tables, and table sinks."""
