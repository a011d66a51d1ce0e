"""Analytics on the loaded tables: material balances, plausibility limits, label clean-up and furnace models."""
