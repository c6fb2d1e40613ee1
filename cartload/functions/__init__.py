"""Column expressions shared by the models, analyses and reports."""
