"""Readers for raw ledger exports: Parquet tables, CSV files and JDBC."""

from kontor.sources.ledger import read_ledger_events, read_table, raw_ledger

__all__ = ["read_ledger_events", "read_table", "raw_ledger"]
