"""Regression models that are trained on, and applied to, DataFrames."""
