"""Warehouse models, each a function that transforms input DataFrames into one output DataFrame."""
