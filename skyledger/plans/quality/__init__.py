"""Data quality and health reports for the feed and its consumers."""
