"""Incrementally update stored tables from new batches, writing only what changed."""
