"""Jobs that explore purchase features and train the anomaly detectors."""
