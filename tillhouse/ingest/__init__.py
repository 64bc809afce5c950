"""Parse API responses and landed JSON lines into validated, typed rows."""
