"""Models that learn from past orders: risk, delivery time, volume, and who or what is slow."""
