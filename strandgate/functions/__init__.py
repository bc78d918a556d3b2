"""Spark SQL expression builders shared by the checks. Each takes and returns SQL strings."""
