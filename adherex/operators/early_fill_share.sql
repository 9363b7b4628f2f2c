-- Share of fills with overlap, 4 places, halves up.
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
, seq AS (
    SELECT *, lag(supply_end) OVER w AS prev_end
    FROM fills
    WINDOW w AS (PARTITION BY rx_id ORDER BY fill_date, refill_id)
),
gaps AS (
    SELECT *, coalesce(greatest(0, fill_date - prev_end), 0) AS gap,
              coalesce(greatest(0, prev_end - fill_date), 0) AS overlap
    FROM seq
)
SELECT patient_id,
       ((count(*) FILTER (WHERE overlap > 0) * 20000 + count(*)) // (2 * count(*))) / 10000.0 AS pct_fills_with_overlap
FROM gaps GROUP BY patient_id
