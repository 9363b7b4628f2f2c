-- Maximal runs of consecutive covered days per patient, all history.
WITH cur AS (
    SELECT * FROM refills
    QUALIFY row_number() OVER (PARTITION BY refill_id ORDER BY loaded_at DESC) = 1
),
fills AS (
    SELECT refill_id, rx_id, patient_id, drug_class, fill_date, days_supply,
           fill_date + days_supply AS supply_end,
           nullif(lower(regexp_replace(drug_class, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS class_key
    FROM cur
    WHERE patient_id IS NOT NULL AND fill_date IS NOT NULL AND days_supply > 0
),
-- every day each fill supplies
supplied AS (
    SELECT refill_id, patient_id, class_key, fill_date, (fill_date + k::INTEGER) AS d
    FROM (SELECT *, unnest(range(days_supply)) AS k FROM fills)
)
, days AS (SELECT DISTINCT patient_id, d FROM supplied),
islands AS (
    SELECT patient_id, d, d - (row_number() OVER (PARTITION BY patient_id ORDER BY d))::INTEGER AS grp
    FROM days
)
SELECT patient_id, min(d) AS span_start, max(d) + 1 AS span_end, count(*)::BIGINT AS days
FROM islands
GROUP BY patient_id, grp
