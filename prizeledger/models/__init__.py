"""Rating, segmentation, forecasting and recommendation models trained on award data."""
