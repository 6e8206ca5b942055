"""Spark ML models that predict missing values in the catalogue."""
