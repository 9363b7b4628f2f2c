-- Claim ids stored in more than one row; changed when the rows differ beyond loaded_at.
SELECT refill_id,
       count(*) AS n_rows,
       count(DISTINCT loaded_at) AS n_versions,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       count(DISTINCT (rx_id, patient_id, drug_class, fill_date, days_supply, refill_number)) > 1 AS changed
FROM refills
GROUP BY refill_id
HAVING count(*) > 1
