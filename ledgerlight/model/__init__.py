"""The star schema: manufacturers, recipients, payments and payment products."""
