"""Statistics on households, addresses, areas, population, income and education."""
