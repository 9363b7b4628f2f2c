-- Treated patients per year and drug class, and how many were covered on at least 80% of days.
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
, days AS (SELECT DISTINCT patient_id, class_key, d FROM supplied),
treated AS (
    SELECT patient_id, class_key, year(fill_date) AS year, min(fill_date) AS first_day
    FROM fills WHERE class_key IS NOT NULL AND year(fill_date) IN (2022, 2023)
    GROUP BY ALL HAVING count(DISTINCT fill_date) > 1
),
shares AS (
    SELECT t.year, t.class_key, t.patient_id, count(*) / (make_date(t.year + 1, 1, 1) - t.first_day)::DOUBLE AS pdc
    FROM treated t JOIN days USING (patient_id, class_key)
    WHERE d >= t.first_day AND year(d) = t.year
    GROUP BY t.year, t.class_key, t.patient_id, t.first_day
)
SELECT year::INTEGER AS year, class_key AS drug_class, count(*) AS n_treated, count(*) FILTER (pdc >= 0.8) AS n_adherent,
       count(*) FILTER (pdc >= 0.8) / count(*) AS adherence_rate, avg(pdc) AS mean_pdc
FROM shares GROUP BY year, class_key
