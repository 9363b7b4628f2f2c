-- Patients, non-adherent patients and the adherent share.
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
    SELECT patient_id, count(DISTINCT d) AS n FROM supplied
    WHERE d >= DATE '2023-10-02' AND d < DATE '2023-12-31'
    GROUP BY patient_id
)
, label AS (SELECT p.patient_id, coalesce(i.n, 0)::BIGINT AS days_covered_90d,
       coalesce(i.n, 0) / 90.0 AS pdc_90d,
       CASE WHEN coalesce(i.n, 0) < 72 THEN 1 ELSE 0 END AS non_adherent_90d
FROM patients p LEFT JOIN inside i USING (patient_id))
SELECT count(*) AS n_patients, count(*) FILTER (WHERE non_adherent_90d = 1) AS n_non_adherent,
       1 - count(*) FILTER (WHERE non_adherent_90d = 1) / count(*) AS adherence_rate
FROM label
