"""Delay models trained with Spark on historical flight data."""
