"""Readers and writers: raw collected lines, rosters, saved stage folders, JSON lines."""
