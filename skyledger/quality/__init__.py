"""Data quality checks for the feed, loads, models and stations."""
