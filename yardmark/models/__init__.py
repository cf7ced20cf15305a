"""Models trained on warehouse data: forecasting, tiering, matching and recommendations."""
