"""DataFrame -> DataFrame operators: routing, keyed maintenance, rankings, streaks, lookups."""
