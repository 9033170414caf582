"""Models trained on feed history: volume forecasting, file anomalies and suspect update scoring."""
