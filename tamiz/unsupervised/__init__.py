"""Clustering, dimensionality reduction and anomaly detection on feature vectors."""
