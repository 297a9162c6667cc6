"""Models trained on meter readings: trends, operating patterns, forecasts and anomaly detection."""
