"""Estimators trained with Spark and the lightweight models they produce."""
