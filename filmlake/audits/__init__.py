"""Staging data profiling and key constraint validation for the data model."""
