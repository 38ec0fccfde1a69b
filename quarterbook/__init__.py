"""Quarterbook: Spark pipelines for the quarterly claims-expense statements of health-plan operators."""

__version__ = "0.1.0"
