"""Ingest, load, build and maintenance jobs that keep a persisted warehouse up to date."""
