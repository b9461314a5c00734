"""Unfiltered scans and map layers for exploring feeds and historical data."""
