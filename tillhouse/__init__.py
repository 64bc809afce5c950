"""An order warehouse on Spark: from paginated API responses to tested marts and metrics."""

__version__ = "0.1.0"
