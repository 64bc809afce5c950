"""Scheduled jobs: extract, load, build, test, publish and archive."""
