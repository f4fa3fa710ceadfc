"""Source file jobs: health checks, schema analysis and compaction."""
