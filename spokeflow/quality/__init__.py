"""Data tests, row-level checks, and completeness monitors for the ingested history."""
