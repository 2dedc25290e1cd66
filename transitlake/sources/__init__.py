"""Readers and writers: stored tables, delivered CSV text, zones and archives."""
