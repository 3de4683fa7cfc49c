"""Model training, ensembling, persistence and inference."""
