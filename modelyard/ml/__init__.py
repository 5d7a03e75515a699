"""Spark ML stages, model recipes, tuning, the run log and the model registry."""
