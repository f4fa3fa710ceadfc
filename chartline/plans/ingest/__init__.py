"""Jobs that load and maintain the flat table."""
