"""Models trained on the stored events: classification, forecasting, clustering, topics and anomaly detection."""
