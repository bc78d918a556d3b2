"""Readers for tables, stored objects, folders and documents, and the versioned output folder."""
