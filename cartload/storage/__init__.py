"""Output storage: published Parquet tables and the cluster's shared scratch directory."""
