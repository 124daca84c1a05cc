"""Models trained on sensor readings: forecasting, risk scoring, clustering and anomaly detection."""
