"""Declarative data quality checks for the warehouse, and source data audits."""
