"""Models that predict, at delivery time, whether an order will get a bad review."""
