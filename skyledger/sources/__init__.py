"""Data sources: stored tables, topics, and replays of stored tables as topics."""
