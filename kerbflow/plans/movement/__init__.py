"""Moves, stays and id changes derived from consecutive vehicle sightings."""
