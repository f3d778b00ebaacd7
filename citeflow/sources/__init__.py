"""Readers for what a mirror holds: feed files, section files, the deletion list and Parquet tables."""
