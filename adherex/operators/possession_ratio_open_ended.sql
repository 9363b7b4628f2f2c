-- Supply dated from 2023-07-04 on over 180, rounded to 4 places, capped at 1.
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
, s AS (
    SELECT patient_id, sum(days_supply)::BIGINT AS total_days_supply
    FROM fills WHERE fill_date >= DATE '2023-07-04'
    GROUP BY patient_id
)
SELECT patient_id, total_days_supply, 180 AS window_days,
       least(1.0, ((total_days_supply * 20000 + 180) // 360) / 10000.0) AS prior_mpr
FROM s
