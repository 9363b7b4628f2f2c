-- Alerts due up to the end of 2023: the first day a prescription was known to be out of supply for seven days.
WITH loads AS (
    SELECT rx_id, refill_id, (loaded_at AT TIME ZONE 'UTC')::DATE AS since,
           max_by(struct_pack(p := patient_id, f := fill_date, s := days_supply), loaded_at) AS c
    FROM refills GROUP BY ALL
),
versions AS (
    SELECT *, lead(since) OVER (PARTITION BY refill_id ORDER BY since) AS until FROM loads
),
-- between two of these days nothing is learned and no fill begins
changes AS (
    SELECT DISTINCT rx_id, unnest([since, greatest(since, c.f)]) AS d FROM versions
),
spells AS (
    SELECT rx_id, d, lead(d, 1, DATE '2024-01-01') OVER (PARTITION BY rx_id ORDER BY d) AS following
    FROM changes WHERE d <= DATE '2023-12-31'
),
ends AS (
    SELECT s.rx_id, s.d, s.following,
           max(struct_pack(e := v.c.f + v.c.s, r := v.refill_id, p := v.c.p)) AS latest
    FROM spells s
    JOIN versions v ON v.rx_id = s.rx_id AND v.since <= s.d AND (v.until IS NULL OR v.until > s.d)
    WHERE v.c.p IS NOT NULL AND v.c.s > 0 AND v.c.f <= s.d
    GROUP BY ALL
),
due AS (
    SELECT rx_id, latest.e AS supply_end, greatest(d, latest.e + 7) AS alert_date, latest.p AS patient_id
    FROM ends WHERE greatest(d, latest.e + 7) < following
)
SELECT rx_id, supply_end, min(alert_date) AS alert_date, min_by(patient_id, alert_date) AS patient_id
FROM due GROUP BY rx_id, supply_end
