"""Forecasting, segmentation and prediction models trained on data lake tables."""
