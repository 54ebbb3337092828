"""Scans and sinks: files, catalog tables, JDBC databases and paged web APIs."""
