-- Missing or out-of-domain patient attributes, one row per issue.
SELECT patient_id, issue FROM (
    SELECT patient_id, 'age_missing' AS issue FROM patients WHERE age IS NULL
    UNION ALL SELECT patient_id, 'age_out_of_range' FROM patients WHERE age < 0 OR age > 120
    UNION ALL SELECT patient_id, 'chronic_flag_missing' FROM patients WHERE chronic_flag IS NULL
    UNION ALL SELECT patient_id, 'chronic_flag_invalid' FROM patients WHERE chronic_flag NOT IN (0, 1)
    UNION ALL SELECT patient_id, 'gender_proxy_missing' FROM patients WHERE gender_proxy IS NULL
    UNION ALL SELECT patient_id, 'gender_proxy_invalid' FROM patients WHERE gender_proxy NOT IN (0, 1)
)
