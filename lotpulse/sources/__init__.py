"""Data sources and sinks: stored tables, topics, keyed stores and replays."""
