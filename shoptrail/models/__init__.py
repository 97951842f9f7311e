"""Anomaly detectors: training, evaluation, versioning and scoring."""
