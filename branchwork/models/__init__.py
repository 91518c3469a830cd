"""Spark ML models for prediction, forecasting and segmentation, trained on features derived from the tables."""
