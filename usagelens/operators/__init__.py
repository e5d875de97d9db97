"""DataFrame -> DataFrame operators: cleaning, summaries, report metrics,
statistics, segments, rankings and run-log analytics."""
