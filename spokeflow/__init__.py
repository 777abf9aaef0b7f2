"""A bike-share availability and weather warehouse, built as PySpark jobs."""
