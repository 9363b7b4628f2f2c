-- Stored rows per source table.
SELECT 'patients' AS table_name, count(*) AS n_rows FROM patients
UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions
UNION ALL SELECT 'refills', count(*) FROM refills
