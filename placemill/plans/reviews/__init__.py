"""Normalisation, aggregation and model training for the collected reviews."""
