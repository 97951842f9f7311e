"""Clickstream ingestion, analytics and anomaly detection for e-commerce, on Apache Spark."""
