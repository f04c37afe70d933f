"""Customer value, segments, clusters and retention."""
