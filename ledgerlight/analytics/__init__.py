"""Exact analyses beyond the standard reports, by manufacturer, recipient, product and relationship."""
