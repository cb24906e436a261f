"""Prediction and clustering models for the registration data. All are trained on aggregated counts."""
