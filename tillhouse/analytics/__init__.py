"""Reports and analyses on top of the models."""
