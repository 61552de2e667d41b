"""Warehouse table models, each defined as a DataFrame transformation."""
