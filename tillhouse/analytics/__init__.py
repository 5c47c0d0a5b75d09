"""Analytics beyond the six marts, built on the same product, store and customer model."""
