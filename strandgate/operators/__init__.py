"""Validation checks implemented as DataFrame transformations."""
