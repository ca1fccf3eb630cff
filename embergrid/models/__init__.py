"""Demand models: forecasting, k-means clustering, Gaussian mixtures and non-negative matrix factorization."""
