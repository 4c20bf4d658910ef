"""Table maintenance: deduplication, merges, backfills and migration."""
