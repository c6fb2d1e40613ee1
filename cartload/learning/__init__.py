"""Predictive models on warehouse data, trained with Spark MLlib and scored in Spark queries."""
