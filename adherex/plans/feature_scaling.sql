-- Mean and population standard deviation of each model feature over all patients.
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
ffills AS (SELECT * FROM fills WHERE fill_date <= DATE '9999-12-31'),
gaps AS (
    SELECT *, coalesce(greatest(0, fill_date - prev_end), 0) AS gap,
              coalesce(greatest(0, prev_end - fill_date), 0) AS overlap
    FROM (SELECT *, lag(supply_end) OVER (PARTITION BY rx_id ORDER BY fill_date, refill_id) AS prev_end FROM ffills)
),
g AS (
    SELECT patient_id, avg(gap) AS avg_refill_gap_days, coalesce(stddev_samp(gap), 0) AS refill_gap_std,
           max(gap)::INTEGER AS max_refill_gap_days, sum(overlap)::BIGINT AS overlap_days, count(*) AS num_fills,
           count(DISTINCT rx_id) AS num_prescriptions, avg(days_supply) AS avg_days_supply,
           count(DISTINCT class_key) AS num_drug_classes,
           greatest(count(DISTINCT class_key) - 1, 0) AS switch_count
    FROM gaps GROUP BY patient_id
),
fdays AS (
    SELECT DISTINCT patient_id, fill_date + k::INTEGER AS d
    FROM (SELECT *, unnest(range(days_supply)) AS k FROM ffills)
),
pdc AS (
    SELECT patient_id, count(*) / 180.0 AS prior_pdc FROM fdays
    WHERE d >= DATE '2023-12-31' - 180 AND d < DATE '2023-12-31' GROUP BY patient_id
),
mpr AS (
    SELECT patient_id, least(sum(days_supply) / 180.0, 1.0) AS prior_mpr FROM ffills
    WHERE fill_date BETWEEN DATE '2023-12-31' - 180 AND DATE '2023-12-31' GROUP BY patient_id
),
ldays AS (
    SELECT DISTINCT patient_id, fill_date + k::INTEGER AS d
    FROM (SELECT *, unnest(range(days_supply)) AS k FROM fills)
),
lab AS (
    SELECT patient_id, count(*) AS n FROM ldays
    WHERE d >= DATE '2023-10-02' AND d < DATE '2023-12-31' GROUP BY patient_id
),
features AS (
    SELECT p.patient_id,
           coalesce(p.age, 0) AS age, coalesce(p.chronic_flag, 0) AS chronic_flag,
           coalesce(p.gender_proxy, 0) AS gender_proxy,
           coalesce(g.avg_refill_gap_days, 0) AS avg_refill_gap_days,
           coalesce(g.refill_gap_std, 0) AS refill_gap_std,
           coalesce(g.max_refill_gap_days, 0) AS max_refill_gap_days,
           coalesce(g.overlap_days, 0) AS overlap_days,
           coalesce(g.num_fills, 0) AS num_fills,
           coalesce(g.num_prescriptions, 0) AS num_prescriptions,
           coalesce(g.avg_days_supply, 0) AS avg_days_supply,
           coalesce(g.num_drug_classes, 0) AS num_drug_classes,
           coalesce(g.switch_count, 0) AS switch_count,
           CASE WHEN g.patient_id IS NULL THEN 0 ELSE coalesce(pdc.prior_pdc, 0) END AS prior_pdc,
           coalesce(mpr.prior_mpr, 0) AS prior_mpr,
           CASE WHEN coalesce(lab.n, 0) < 72 THEN 1 ELSE 0 END AS non_adherent_90d
    FROM patients p
    LEFT JOIN g USING (patient_id)
    LEFT JOIN pdc USING (patient_id)
    LEFT JOIN mpr USING (patient_id)
    LEFT JOIN lab USING (patient_id)
)
, m AS (
    SELECT patient_id, age, chronic_flag, num_prescriptions, avg_days_supply, prior_mpr, prior_pdc,
           avg_refill_gap_days, refill_gap_std, switch_count, overlap_days, num_drug_classes,
           max_refill_gap_days
    FROM features
),
long AS (UNPIVOT m ON COLUMNS(* EXCLUDE (patient_id)) INTO NAME feature VALUE x),
pos AS (
    SELECT * FROM (VALUES ('age', 1), ('chronic_flag', 2), ('num_prescriptions', 3), ('avg_days_supply', 4),
                          ('prior_mpr', 5), ('prior_pdc', 6), ('avg_refill_gap_days', 7), ('refill_gap_std', 8),
                          ('switch_count', 9), ('overlap_days', 10), ('num_drug_classes', 11),
                          ('max_refill_gap_days', 12)) v(feature, position)
)
SELECT feature, position, avg(x::DOUBLE) AS mean, stddev_pop(x::DOUBLE) AS std
FROM long JOIN pos USING (feature)
GROUP BY feature, position
