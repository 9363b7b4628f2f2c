-- Prescriptions written by 2023-12-01 and not filled within 30 days.
WITH cur AS (
    SELECT * FROM refills
    QUALIFY row_number() OVER (PARTITION BY refill_id ORDER BY loaded_at DESC) = 1
),
first_fills AS (
    SELECT p.rx_id, min(c.fill_date) AS first_fill_date
    FROM prescriptions p JOIN cur c ON c.rx_id = p.rx_id AND c.fill_date BETWEEN p.rx_start_date AND DATE '2023-12-31'
    WHERE c.patient_id IS NOT NULL AND c.days_supply > 0
    GROUP BY p.rx_id
)
SELECT p.rx_id, p.patient_id, p.drug_class, p.rx_start_date, f.first_fill_date,
       (f.first_fill_date - p.rx_start_date)::INTEGER AS days_to_first_fill
FROM prescriptions p LEFT JOIN first_fills f USING (rx_id)
WHERE p.rx_start_date <= DATE '2023-12-01' AND (f.first_fill_date IS NULL OR f.first_fill_date - p.rx_start_date > 30)
