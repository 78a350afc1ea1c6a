"""Warehouse table layout, writes, recovery and incremental updates."""
