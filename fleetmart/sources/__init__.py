"""Readers and writers: CSV, JSON, XML, the table store, extracts, the broker."""
