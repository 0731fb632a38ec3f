"""Load, validate, model and analyse payment disclosures from drug and device manufacturers with Spark."""
