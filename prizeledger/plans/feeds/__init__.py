"""Backfills that run the streaming jobs to completion over archived data."""
