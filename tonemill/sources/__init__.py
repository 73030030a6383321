"""Readers for the stored tables, the raw feed and delivered CSV files."""
