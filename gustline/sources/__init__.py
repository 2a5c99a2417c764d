"""Readers and ingest checks for the input tables."""
