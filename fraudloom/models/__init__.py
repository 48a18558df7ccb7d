"""Scoring, segmentation, forecasting and rule discovery models trained on warehouse data."""
