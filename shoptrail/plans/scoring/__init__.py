"""Jobs that apply and monitor the anomaly detection models."""
