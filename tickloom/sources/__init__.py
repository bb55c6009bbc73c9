"""Readers and writers for external data: quote files, CSV downloads, JSON records and databases."""
