"""Demand forecasting and order recommendations."""
