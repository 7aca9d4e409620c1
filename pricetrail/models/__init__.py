"""Predictive models trained on warehouse data. Each model is fitted from sums aggregated in Spark."""
