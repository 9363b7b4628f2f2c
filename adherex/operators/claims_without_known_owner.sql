-- Current claims whose patient or prescription is missing or unknown.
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
SELECT c.refill_id, c.rx_id, c.patient_id,
       CASE
           WHEN c.patient_id IS NULL THEN 'no_patient'
           WHEN NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id) THEN 'unknown_patient'
           WHEN NOT EXISTS (SELECT 1 FROM prescriptions r WHERE r.rx_id = c.rx_id) THEN 'unknown_rx'
           WHEN EXISTS (SELECT 1 FROM prescriptions r WHERE r.rx_id = c.rx_id
                        AND r.patient_id IS DISTINCT FROM c.patient_id) THEN 'patient_mismatch'
       END AS reason
FROM cur c
WHERE reason IS NOT NULL
