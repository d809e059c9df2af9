"""Readers for tables and source CSV files, and writers for job outputs."""
