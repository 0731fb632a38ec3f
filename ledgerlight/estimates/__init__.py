"""Fast approximate queries with known error bounds, based on mergeable sketches and sampling."""
