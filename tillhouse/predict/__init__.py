"""Spark MLlib models trained on the order history."""
