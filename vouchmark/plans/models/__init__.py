"""Statistical and machine learning models for scoring, segmentation and forecasting."""
