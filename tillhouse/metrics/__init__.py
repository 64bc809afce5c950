"""Business metric definitions, plus revenue and churn aggregations at every grain."""
