"""Models fitted to order data. Orders are pre-aggregated to counts or sums, so fitting does not rescan them."""
