"""Warehouse models: eight staging tables, the star schema built on them, and the zip dimension."""
