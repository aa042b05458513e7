"""Batch jobs that load files and store, merge, audit and publish tables."""
