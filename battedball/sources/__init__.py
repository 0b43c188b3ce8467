"""Readers and writers for stored tables, HTML pages, CSV files, reports and published versions."""
