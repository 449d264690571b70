"""Scans of the raw tables, with declared schemas, and the line parsers."""
