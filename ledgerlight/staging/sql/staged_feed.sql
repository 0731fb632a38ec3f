SELECT * FROM $staged_rows WHERE source = 'current'
