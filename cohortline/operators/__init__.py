"""Reusable DataFrame transformations, from record linkage to model evaluation."""
