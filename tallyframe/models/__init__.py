"""Statistical models: sketches, sampling, forecasts, clustering, anomaly scores and voter flows."""
