"""Build the hourly availability star schema from the lake."""
