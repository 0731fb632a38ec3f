-- The staged rows of the prior and current feeds that meet the payment constraints.
SELECT * REPLACE (manufacturer_key AS manufacturer_id), date_of_payment AS payment_date
FROM $staged_rows
WHERE accepted AND source IN ('prior', 'current')
