"""Flow forecasting: feature preparation, boosted trees, linear models, validation and explainability."""
