"""Structured Streaming loads of ledger deliveries."""
