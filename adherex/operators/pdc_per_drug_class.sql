-- Covered days in [2023-07-04, 2023-12-31) per patient and normalised drug class.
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
, pairs AS (SELECT DISTINCT patient_id, class_key FROM fills WHERE class_key IS NOT NULL),
inside AS (
    SELECT patient_id, class_key, count(DISTINCT d) AS n FROM supplied
    WHERE class_key IS NOT NULL AND d >= DATE '2023-07-04' AND d < DATE '2023-12-31'
    GROUP BY patient_id, class_key
)
SELECT p.patient_id, p.class_key AS drug_class, coalesce(i.n, 0)::BIGINT AS days_covered,
       coalesce(i.n, 0) / 180.0 AS pdc
FROM pairs p LEFT JOIN inside i USING (patient_id, class_key)
