"""Skew-resistant join, ordering and graph operators."""
