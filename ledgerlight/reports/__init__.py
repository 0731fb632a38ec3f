"""The standard reports on the star model, and their export to files."""
