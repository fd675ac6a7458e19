"""Features, models and evaluation metrics for forecasting production and maintenance needs."""
