-- Patients covered on 72 of the 90 days before each month end, by the claims known some days later and by all claims.
WITH ends AS (
    SELECT (date_trunc('month', m) + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS as_of
    FROM range(DATE '2022-06-01', DATE '2024-01-01', INTERVAL 1 MONTH) t(m)
),
-- the last wait stands for the whole table
cuts AS (SELECT as_of, w AS wait_days FROM ends, (VALUES (0), (30), (60), (90), (180), (999999)) v(w)),
known AS (
    SELECT c.as_of, c.wait_days, r.refill_id,
           max_by(struct_pack(p := r.patient_id, f := r.fill_date, s := r.days_supply), r.loaded_at) AS claim
    FROM cuts c
    JOIN refills r ON (r.loaded_at AT TIME ZONE 'UTC')::DATE <= c.as_of + c.wait_days
    GROUP BY ALL
),
days AS (
    SELECT DISTINCT as_of, wait_days, claim.p AS patient_id,
           unnest(range(greatest(0, claim.f - (as_of - 90)), least(90, claim.f - (as_of - 90) + claim.s))) AS d
    FROM known
    WHERE claim.p IS NOT NULL AND claim.f IS NOT NULL AND claim.s > 0
),
adherent AS (
    SELECT as_of, wait_days, patient_id FROM days GROUP BY ALL HAVING count(*) >= 72
),
judged AS (
    SELECT c.as_of, c.wait_days, a.patient_id IS NOT NULL AS as_known, f.patient_id IS NOT NULL AS final
    FROM cuts c
    CROSS JOIN patients p
    LEFT JOIN adherent a ON a.as_of = c.as_of AND a.wait_days = c.wait_days AND a.patient_id = p.patient_id
    LEFT JOIN adherent f ON f.as_of = c.as_of AND f.wait_days = 999999 AND f.patient_id = p.patient_id
    WHERE c.wait_days < 999999
)
SELECT as_of, wait_days, count(*) AS n_patients, count(*) FILTER (as_known) AS n_adherent,
       count(*) FILTER (as_known) / count(*) AS adherence_rate,
       count(*) FILTER (final) AS n_adherent_final, count(*) FILTER (as_known <> final) AS n_changed
FROM judged
GROUP BY as_of, wait_days
