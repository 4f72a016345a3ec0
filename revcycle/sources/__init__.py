"""Readers and writers: raw tables, delivered CSV/JSON files, published results."""
