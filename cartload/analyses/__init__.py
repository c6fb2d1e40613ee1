"""Exploratory and business analyses. Each takes a ``Warehouse`` and returns a DataFrame."""
