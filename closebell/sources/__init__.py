"""Ingestion and export jobs for calendars, index files, CSV files and databases."""
