"""Data quality tests, feed monitors and policies for handling invalid rows."""
