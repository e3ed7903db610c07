"""Readers and writers: landed tables, CSV files, profile pages, topics."""
