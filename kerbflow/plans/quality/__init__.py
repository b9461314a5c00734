"""Data quality checks for the feeds, the lake and the warehouse."""
