SELECT * FROM $accepted_payments WHERE source = 'current'
