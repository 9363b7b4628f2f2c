-- Warehouse feature table: unclipped coverage, open-ended possession ratio, rounding, warehouse defaults.
WITH cur AS (
    SELECT * FROM refills
    QUALIFY row_number() OVER (PARTITION BY refill_id ORDER BY loaded_at DESC) = 1
),
fills AS (
    SELECT refill_id, rx_id, patient_id, fill_date, days_supply, fill_date + days_supply AS supply_end,
           nullif(lower(regexp_replace(drug_class, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS class_key
    FROM cur
    WHERE patient_id IS NOT NULL AND fill_date IS NOT NULL AND days_supply > 0
),
gaps AS (
    SELECT *, coalesce(greatest(0, fill_date - prev_end), 0) AS gap,
              coalesce(greatest(0, prev_end - fill_date), 0) AS overlap
    FROM (SELECT *, lag(supply_end) OVER (PARTITION BY rx_id ORDER BY fill_date, refill_id) AS prev_end FROM fills)
),
g AS (
    SELECT patient_id, count(DISTINCT rx_id) AS num_prescriptions,
           ((sum(days_supply) * 20 + count(*)) // (2 * count(*))) / 10.0 AS avg_days_supply,
           count(DISTINCT class_key) AS num_drug_classes,
           greatest(count(DISTINCT class_key) - 1, 0) AS switch_count,
           avg(gap) AS avg_refill_gap_days, stddev_samp(gap) AS refill_gap_std,
           max(gap)::INTEGER AS max_refill_gap_days, sum(overlap)::BIGINT AS overlap_days
    FROM gaps GROUP BY patient_id
),
days AS (
    SELECT patient_id, fill_date, fill_date + k::INTEGER AS d
    FROM (SELECT *, unnest(range(days_supply)) AS k FROM fills)
),
pdc AS (
    SELECT patient_id, ((count(DISTINCT d) * 20000 + 180) // 360) / 10000.0 AS prior_pdc
    FROM days WHERE fill_date >= DATE '2023-07-04' GROUP BY patient_id
),
mpr AS (
    SELECT patient_id, least(1.0, ((sum(days_supply) * 20000 + 180) // 360) / 10000.0) AS prior_mpr
    FROM fills WHERE fill_date >= DATE '2023-07-04' GROUP BY patient_id
),
lab AS (
    SELECT patient_id, count(DISTINCT d) AS n FROM days WHERE fill_date >= DATE '2023-10-02' GROUP BY patient_id
)
SELECT p.patient_id, p.age, p.chronic_flag,
       coalesce(g.num_prescriptions, 0) AS num_prescriptions,
       coalesce(g.avg_days_supply, 30.0) AS avg_days_supply,
       coalesce(g.num_drug_classes, 0) AS num_drug_classes,
       coalesce(g.switch_count, 0) AS switch_count,
       coalesce(pdc.prior_pdc, 0) AS prior_pdc,
       coalesce(mpr.prior_mpr, 0) AS prior_mpr,
       coalesce(g.avg_refill_gap_days, 0) AS avg_refill_gap_days,
       coalesce(g.refill_gap_std, 0) AS refill_gap_std,
       coalesce(g.max_refill_gap_days, 0) AS max_refill_gap_days,
       coalesce(g.overlap_days, 0) AS overlap_days,
       CASE WHEN coalesce(lab.n, 0) / 90.0 < 0.8 THEN 1 ELSE 0 END AS non_adherent_90d
FROM patients p
LEFT JOIN g USING (patient_id)
LEFT JOIN pdc USING (patient_id)
LEFT JOIN mpr USING (patient_id)
LEFT JOIN lab USING (patient_id)
