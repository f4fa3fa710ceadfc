"""Models trained on the feed, each saved with its evaluation metrics."""
