"""Input sources: dataset definitions, delivered text files and CSV parsing."""
