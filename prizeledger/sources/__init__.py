"""Readers and writers for exports, downloaded files and job output tables."""
