"""Models trained on the sales data. Each is evaluated on a held-out test set."""
