-- Latest version of every claim id.
SELECT refill_id, rx_id, patient_id, drug_class, fill_date, days_supply, refill_number, loaded_at
FROM refills
QUALIFY row_number() OVER (PARTITION BY refill_id ORDER BY loaded_at DESC) = 1
