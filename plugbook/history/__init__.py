"""Registration history derived from the change feed and from full extracts."""
