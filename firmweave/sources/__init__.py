"""Schemas, readers and writers for the source tables, their exports and their change feeds."""
