WITH listed AS (
    SELECT source,
        list_value(COLUMNS(['change_type', 'covered_recipient_type', 'covered_recipient_specialty_1', 'recipient_state',
            'manufacturer_id', 'manufacturer_name', 'form_of_payment', 'nature_of_payment', 'dispute_status'])),
        list_value(*COLUMNS('^name_of_drug_or_device_or_supply_')) AS product_name,
        list_value(*COLUMNS('^product_category_or_therapeutic_area_')) AS product_category,
        list_value(*COLUMNS('^indicate_drug_or_device_or_supply_')) AS product_type
    FROM $parsed_rows
    WHERE source <> 'revision'
), cells AS (
    SELECT source, column_name, unnest(coalesce(nullif(list_distinct(found), []), [NULL])) AS value
    FROM (UNPIVOT listed ON COLUMNS(* EXCLUDE (source)) INTO NAME column_name VALUE found)
), counts AS (
    SELECT column_name, value, count(*) FILTER (source = 'prior') AS earlier,
        count(*) FILTER (source = 'current') AS later
    FROM cells
    GROUP BY column_name, value
), changes AS (
    SELECT *, later / nullif(sum(later) OVER whole, 0) - earlier / nullif(sum(earlier) OVER whole, 0) AS change
    FROM counts
    WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name, count(*) FILTER (earlier = 0) AS new_values, count(*) FILTER (later = 0) AS lost_values,
    sum(abs(change)) / 2 AS shifted_share, first(value ORDER BY abs(change) DESC, value) AS top_mover,
    first(change ORDER BY abs(change) DESC, value) AS top_mover_change
FROM changes
GROUP BY ALL
