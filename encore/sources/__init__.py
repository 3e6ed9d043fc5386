"""Readers for stored tables, export records and landed web-API responses."""
