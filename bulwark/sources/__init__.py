"""Readers and writers: landed tables, JSON pages, seed files and sinks."""
