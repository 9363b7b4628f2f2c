-- Label from distinct days supplied by fills dated from 2023-10-02 on.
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
, n AS (
    SELECT patient_id, count(DISTINCT d) AS n FROM supplied
    WHERE fill_date >= DATE '2023-10-02'
    GROUP BY patient_id
)
SELECT p.patient_id, coalesce(n.n, 0)::BIGINT AS days_covered_90d,
       ((coalesce(n.n, 0) * 20000 + 90) // 180) / 10000.0 AS pdc_90d,
       CASE WHEN coalesce(n.n, 0) / 90.0 < 0.8 THEN 1 ELSE 0 END AS non_adherent_90d
FROM patients p LEFT JOIN n USING (patient_id)
