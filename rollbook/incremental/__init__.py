"""Incremental updates that merge new deliveries into stored tables without a full rebuild."""
