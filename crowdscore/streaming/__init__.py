"""The goal jobs over a stream of collected lines, with checkpoints for exactly-once restarts."""
