"""Estimators and models, fitted on bounded-size summaries aggregated by Spark."""
