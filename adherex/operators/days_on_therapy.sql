-- Days from first fill to the first gap longer than 60 days, censored at 2023-12-31.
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
, days AS (SELECT DISTINCT patient_id, d FROM supplied WHERE fill_date <= DATE '2023-12-31'),
islands AS (
    SELECT patient_id, d, d - (row_number() OVER (PARTITION BY patient_id ORDER BY d))::INTEGER AS grp
    FROM days
),
spans AS (SELECT patient_id, min(d) AS s, max(d) + 1 AS e FROM islands GROUP BY patient_id, grp),
gaps AS (
    SELECT patient_id, e AS gap_start, coalesce(lead(s) OVER (PARTITION BY patient_id ORDER BY s), DATE '2023-12-31') AS gap_end,
           lead(s) OVER (PARTITION BY patient_id ORDER BY s) IS NULL AS open
    FROM spans WHERE s < DATE '2023-12-31'
)
, first AS (SELECT patient_id, min(s) AS first_fill_date FROM spans GROUP BY patient_id),
lapse AS (
    SELECT patient_id, min(gap_start) AS discontinued_on FROM gaps
    WHERE gap_end - gap_start > 60 GROUP BY patient_id
)
SELECT patient_id, first_fill_date, discontinued_on,
       greatest(coalesce(discontinued_on, DATE '2023-12-31') - first_fill_date, 0)::BIGINT AS persistence_days,
       CASE WHEN discontinued_on IS NULL THEN 0 ELSE 1 END AS discontinued
FROM first LEFT JOIN lapse USING (patient_id)
