"""Approximate aggregations, machine learning models and fuzzy matching."""
