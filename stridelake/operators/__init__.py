"""DataFrame-to-DataFrame operators: deduplication, ordered scans, plans, zones, weekly volume,
summaries, corrections, merges, feed checks, features and clustering."""
