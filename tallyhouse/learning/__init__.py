"""Spark ML models trained on historical warehouse data."""
