-- Patient attributes with nulls as 0.
SELECT patient_id, coalesce(age, 0) AS age, coalesce(chronic_flag, 0) AS chronic_flag,
       coalesce(gender_proxy, 0) AS gender_proxy
FROM patients
