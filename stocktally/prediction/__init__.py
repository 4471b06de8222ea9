"""Predict a product's sales dollars from its purchasing features with MLlib."""
