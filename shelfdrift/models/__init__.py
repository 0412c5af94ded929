"""Models fitted to the data: predictions, price levels, tiers, themes and brands."""
