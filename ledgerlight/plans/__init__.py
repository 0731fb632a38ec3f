"""End-to-end pipelines that chain the layers and their data quality gates."""
