"""Readers and writers for input tables, raw JSON feeds, output tables, CSV and JDBC."""
