"""Clinical statistics over the feed."""
