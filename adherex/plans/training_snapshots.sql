-- Model input at the month ends of June 2022 to September 2023 from what was known then, label from the 90 days after.
WITH ends AS (
    SELECT (date_trunc('month', m) + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS as_of
    FROM range(DATE '2022-06-01', DATE '2023-10-01', INTERVAL 1 MONTH) t(m)
),
cur AS (
    SELECT * FROM refills
    QUALIFY row_number() OVER (PARTITION BY refill_id ORDER BY loaded_at DESC) = 1
),
supplied AS (
    SELECT DISTINCT patient_id, fill_date + k::INTEGER AS d
    FROM (SELECT *, unnest(range(days_supply)) AS k FROM cur
          WHERE patient_id IS NOT NULL AND fill_date IS NOT NULL AND days_supply > 0)
),
known AS (
    SELECT as_of, r.* FROM ends JOIN refills r ON r.loaded_at < (as_of + 1)::TIMESTAMP
    QUALIFY row_number() OVER (PARTITION BY as_of, refill_id ORDER BY loaded_at DESC) = 1
),
fills AS (
    SELECT as_of, refill_id, rx_id, patient_id, fill_date, days_supply, fill_date + days_supply AS supply_end,
           nullif(lower(regexp_replace(drug_class, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS class_key
    FROM known
    WHERE patient_id IS NOT NULL AND fill_date <= as_of AND days_supply > 0
),
gaps AS (
    SELECT *, coalesce(greatest(0, fill_date - prev_end), 0) AS gap,
              coalesce(greatest(0, prev_end - fill_date), 0) AS overlap
    FROM (SELECT *, lag(supply_end) OVER (PARTITION BY as_of, rx_id ORDER BY fill_date, refill_id) AS prev_end FROM fills)
),
g AS (
    SELECT patient_id, as_of, avg(gap) AS avg_refill_gap_days, coalesce(stddev_samp(gap), 0) AS refill_gap_std,
           max(gap)::INTEGER AS max_refill_gap_days, sum(overlap)::BIGINT AS overlap_days,
           count(DISTINCT rx_id) AS num_prescriptions, avg(days_supply) AS avg_days_supply,
           count(DISTINCT class_key) AS num_drug_classes,
           least(coalesce(sum(days_supply) FILTER (fill_date >= as_of - 180), 0) / 180.0, 1.0) AS prior_mpr
    FROM gaps GROUP BY patient_id, as_of
),
recent AS (
    SELECT DISTINCT patient_id, as_of, d
    FROM (SELECT *, fill_date + unnest(range(days_supply))::INTEGER AS d FROM fills WHERE supply_end > as_of - 180)
    WHERE d >= as_of - 180 AND d < as_of
),
pdc AS (SELECT patient_id, as_of, count(*) / 180.0 AS prior_pdc FROM recent GROUP BY ALL),
ahead AS (
    SELECT patient_id, as_of, count(*) AS n FROM supplied JOIN ends ON d > as_of AND d <= as_of + 90 GROUP BY ALL
)
SELECT g.patient_id, g.as_of, coalesce(p.age, 0) AS age, coalesce(p.chronic_flag, 0) AS chronic_flag,
       num_prescriptions, avg_days_supply, prior_mpr, coalesce(prior_pdc, 0) AS prior_pdc, avg_refill_gap_days,
       refill_gap_std, greatest(num_drug_classes - 1, 0) AS switch_count, overlap_days, num_drug_classes,
       max_refill_gap_days, CASE WHEN coalesce(n, 0) < 72 THEN 1 ELSE 0 END AS non_adherent_90d
FROM g JOIN patients p USING (patient_id)
LEFT JOIN pdc USING (patient_id, as_of)
LEFT JOIN ahead USING (patient_id, as_of)
