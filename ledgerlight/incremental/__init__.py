"""Incremental loads: revision merges, dimension upserts, additional program years and raw layer ingestion."""
