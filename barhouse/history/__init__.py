"""Incremental price history: merges, bar versioning and incrementally refreshed marts."""
