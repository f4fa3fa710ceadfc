"""Data quality checks and audits for the feed and the flat table."""
