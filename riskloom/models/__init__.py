"""Boosted-tree models: training, calibration, prediction, explanation and storage."""
