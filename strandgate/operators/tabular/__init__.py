"""Validate delimited tables against schema descriptors.

Schemas are treated as data: their field definitions are joined to the rows, so one set of
expressions validates the cells of every table in a single pass.
"""
