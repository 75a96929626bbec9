"""Readers: Parquet tables, export CSV and zip payloads, landing listings."""
