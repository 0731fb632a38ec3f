"""Build the staging table from the raw feed: filter, clean, cast, flag quality issues and deduplicate."""
