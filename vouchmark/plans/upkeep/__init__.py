"""Table maintenance jobs: merges, refreshes, history tracking and backfills."""
