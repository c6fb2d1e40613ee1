"""Datasets for the five dashboard pages: overview, loyalty, products, delivery and sellers."""
