WITH totals AS (
    SELECT m.manufacturer_name, sum(payment_amount) AS everywhere,
        sum(if(feed_seq IN (SELECT feed_seq FROM $state_quota WHERE run = 'default'), payment_amount, 0)) AS sliced
    FROM $feed_payments JOIN $dim_manufacturer m USING (manufacturer_id)
    GROUP BY ALL
)
SELECT manufacturer_name, everywhere::DOUBLE AS national_amount, sliced::DOUBLE AS slice_amount,
    everywhere / nullif(sum(everywhere) OVER (), 0) AS national_share,
    sliced / nullif(sum(sliced) OVER (), 0) AS slice_share,
    (rank() OVER (ORDER BY everywhere DESC))::INT AS national_rank,
    (rank() OVER (ORDER BY sliced DESC))::INT AS slice_rank
FROM totals
