"""DataFrame-to-DataFrame operators: cleaning, joins, rollups, summaries, splits, learning and evaluation."""
