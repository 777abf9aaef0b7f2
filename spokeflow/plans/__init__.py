"""Multi-step jobs: full model builds, incremental refreshes, and the hourly pipeline."""
