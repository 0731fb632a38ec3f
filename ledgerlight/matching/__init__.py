"""Record linkage: repair missing keys and merge keys that refer to the same entity."""
