"""Feed ingestion from the landing area into the lake."""
