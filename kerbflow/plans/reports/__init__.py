"""Reports on supply, weather, fleets and stations."""
