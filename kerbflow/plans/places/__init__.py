"""Zone boundaries, walking distances and vehicle hotspots."""
