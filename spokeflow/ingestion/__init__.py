"""Exactly-once ingestion of feed documents from the landing zone into the raw tables."""
