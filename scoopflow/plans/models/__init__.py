"""Forecasting, prediction and segmentation models, with a time-based train/test split."""
