-- Distinct covered days in [2023-07-04, 2023-12-31) per patient with any valid fill.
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
, inside AS (
    SELECT DISTINCT patient_id, d FROM supplied
    WHERE d >= DATE '2023-07-04' AND d < DATE '2023-12-31'
)
SELECT p.patient_id, count(i.d)::BIGINT AS days_covered, count(i.d) / 180.0 AS prior_pdc
FROM (SELECT DISTINCT patient_id FROM fills) p
LEFT JOIN inside i USING (patient_id)
GROUP BY p.patient_id
