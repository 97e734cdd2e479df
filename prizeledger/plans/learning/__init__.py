"""Ratings, segments, forecasts and recommendations."""
