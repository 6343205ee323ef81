"""Readers and writers for input tables, broker responses, import/export files and tables maintained by jobs."""
