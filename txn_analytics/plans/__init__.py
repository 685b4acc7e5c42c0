"""Batch jobs that combine sources, operators and models and store their results."""
