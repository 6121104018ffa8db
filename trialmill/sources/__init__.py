"""Data sources: registry tables, CSV exports and SQL views."""
