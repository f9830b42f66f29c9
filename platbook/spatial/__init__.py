"""Spatial analyses that match records by location rather than by join key."""
