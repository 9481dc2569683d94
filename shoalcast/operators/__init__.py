"""Reusable DataFrame transformations that take column names and contain no domain logic."""
