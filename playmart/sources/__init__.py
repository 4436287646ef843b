"""Readers: stored tables, catalog JSON files, JSON log lines, CSV exports, JDBC."""
