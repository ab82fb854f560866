"""Classification, forecasting, segmentation and recommendation models."""
