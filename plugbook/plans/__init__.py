"""Batch jobs for ingestion, table maintenance and reporting."""
