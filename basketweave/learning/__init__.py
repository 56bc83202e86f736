"""Models trained on purchases, product names and offer responses."""
