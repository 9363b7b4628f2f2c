-- Balanced class weights of the training rows: test quotas are ceil(0.2 n) shared by largest
-- remainder (equal remainders to the smaller label), so training counts per class are fixed.
WITH cur AS (
    SELECT * FROM refills
    QUALIFY row_number() OVER (PARTITION BY refill_id ORDER BY loaded_at DESC) = 1
),
fills AS (
    SELECT patient_id, fill_date, days_supply FROM cur
    WHERE patient_id IS NOT NULL AND fill_date IS NOT NULL AND days_supply > 0
),
days AS (
    SELECT DISTINCT patient_id, fill_date + k::INTEGER AS d
    FROM (SELECT *, unnest(range(days_supply)) AS k FROM fills)
),
inside AS (
    SELECT patient_id, count(*) AS n FROM days
    WHERE d >= DATE '2023-10-02' AND d < DATE '2023-12-31' GROUP BY patient_id
),
label AS (
    SELECT p.patient_id, CASE WHEN coalesce(i.n, 0) < 72 THEN 1 ELSE 0 END AS non_adherent_90d
    FROM patients p LEFT JOIN inside i USING (patient_id)
),
classes AS (SELECT non_adherent_90d, count(*) AS n_c FROM label GROUP BY non_adherent_90d),
tot AS (SELECT sum(n_c) AS n, ceil(0.2 * sum(n_c))::BIGINT AS t FROM classes),
shares AS (
    SELECT c.non_adherent_90d, c.n_c, (tot.t * c.n_c) // tot.n AS base, (tot.t * c.n_c) % tot.n AS rem,
           tot.t, tot.n
    FROM classes c, tot
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY rem DESC, non_adherent_90d) AS r,
           t - sum(base) OVER () AS leftover
    FROM shares
),
quota AS (
    SELECT non_adherent_90d, n_c, base + CASE WHEN r <= leftover THEN 1 ELSE 0 END AS n_test FROM ranked
)
SELECT non_adherent_90d, (n_c - n_test)::BIGINT AS n_train,
       sum(n_c - n_test) OVER () / (count(*) OVER () * (n_c - n_test)) AS weight
FROM quota
