"""Supervised models.

Each model family fits all folds and hyperparameter combinations in the same passes over the data, so a
grid search costs about as many scans as a single fit.
"""
