"""Checks and profiles: pure functions from a DataFrame to a typed DataFrame."""
