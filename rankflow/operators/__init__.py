"""Reusable DataFrame transformations that do not read input tables or write outputs."""
