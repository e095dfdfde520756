"""Models trained on the silver tables for segmentation, forecasting, scoring and recommendations."""
