"""Readers and writers for input tables, export files and tables maintained by jobs."""
