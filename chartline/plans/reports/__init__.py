"""The monthly tenant report and related jobs."""
