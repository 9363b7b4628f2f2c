-- Covered days of the 180 days before each month end, June 2022 to December 2023.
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
, ends AS (
    SELECT (date_trunc('month', m) + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS as_of
    FROM range(DATE '2022-06-01', DATE '2024-01-01', INTERVAL 1 MONTH) t(m)
),
days AS (SELECT DISTINCT patient_id, d FROM supplied),
grid AS (SELECT DISTINCT patient_id, as_of FROM fills, ends)
SELECT g.patient_id, g.as_of, count(d.d)::BIGINT AS days_covered, count(d.d) / 180.0 AS pdc
FROM grid g
LEFT JOIN days d ON d.patient_id = g.patient_id AND d.d >= g.as_of - 180 AND d.d < g.as_of
GROUP BY g.patient_id, g.as_of
