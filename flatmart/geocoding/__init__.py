"""Geocoding for streets and blocks."""
