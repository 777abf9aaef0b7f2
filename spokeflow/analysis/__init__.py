"""Reports on usage, weather and station behaviour."""
