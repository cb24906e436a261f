"""Data quality checks on incoming files and the stored table, for issues that a load silently accepts."""
