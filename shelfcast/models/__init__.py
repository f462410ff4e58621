"""Demand models, model evaluation and settings fitted from data."""
