"""Continuous jobs over the analytics API request stream."""
