"""Readers: typed tables, record dump files, fetched web pages."""
