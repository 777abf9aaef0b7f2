"""Machine learning models: weather regressions, short-term predictions and station clustering."""
