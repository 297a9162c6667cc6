"""Declarative data quality checks and their evaluation."""
