"""Whole jobs composed from the operators: leaderboards, staged runs, upserts."""
