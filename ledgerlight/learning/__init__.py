"""Models for imputation, prediction and review prioritisation."""
