"""Readers for tables, topics, trade logs, snapshots and daily bar files."""
