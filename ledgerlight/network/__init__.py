"""The bipartite graph of manufacturers and recipients, linked by payments."""
