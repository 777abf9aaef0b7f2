"""Data sources: declared schemas, table catalogs, and JSON documents in the landing zone."""
