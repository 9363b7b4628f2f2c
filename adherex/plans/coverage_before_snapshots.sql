-- Coverage of the six 30-day periods before each training snapshot, from what was known then.
WITH ends AS (
    SELECT (date_trunc('month', m) + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS as_of
    FROM range(DATE '2022-06-01', DATE '2023-10-01', INTERVAL 1 MONTH) t(m)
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
days AS (
    SELECT DISTINCT patient_id, as_of, d
    FROM (SELECT *, fill_date + unnest(range(days_supply))::INTEGER AS d FROM fills WHERE supply_end > as_of - 180)
    WHERE d >= as_of - 180 AND d < as_of
),
shares AS (
    SELECT patient_id, as_of,
           (SELECT count(*) FROM days x WHERE x.patient_id = f.patient_id AND x.as_of = f.as_of AND d >= f.as_of - 30) / 30 AS pdc_1,
           (SELECT count(*) FROM days x WHERE x.patient_id = f.patient_id AND x.as_of = f.as_of AND d >= f.as_of - 60 AND d < f.as_of - 30) / 30 AS pdc_2,
           (SELECT count(*) FROM days x WHERE x.patient_id = f.patient_id AND x.as_of = f.as_of AND d >= f.as_of - 90 AND d < f.as_of - 60) / 30 AS pdc_3,
           (SELECT count(*) FROM days x WHERE x.patient_id = f.patient_id AND x.as_of = f.as_of AND d >= f.as_of - 120 AND d < f.as_of - 90) / 30 AS pdc_4,
           (SELECT count(*) FROM days x WHERE x.patient_id = f.patient_id AND x.as_of = f.as_of AND d >= f.as_of - 150 AND d < f.as_of - 120) / 30 AS pdc_5,
           (SELECT count(*) FROM days x WHERE x.patient_id = f.patient_id AND x.as_of = f.as_of AND d < f.as_of - 150) / 30 AS pdc_6
    FROM (SELECT DISTINCT patient_id, as_of FROM fills) f JOIN patients USING (patient_id)
)
SELECT *, (5 * (pdc_1 - pdc_6) + 3 * (pdc_2 - pdc_5) + pdc_3 - pdc_4) / 35 AS pdc_slope FROM shares
