"""Readers and writers for tables, scratch storage, snapshots, histories and incoming files."""
