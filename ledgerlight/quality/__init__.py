"""Data quality checks for each layer, and the quality gate that stops a run on a critical failure."""
