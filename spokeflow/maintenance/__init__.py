"""Table maintenance: repair, retention, compaction, backfills and incremental refreshes."""
