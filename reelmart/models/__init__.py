"""Warehouse table models, defined as pure DataFrame transformations."""
