"""Readers for delivered files and datasets, and writers for tables and reports."""
