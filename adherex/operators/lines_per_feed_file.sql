-- Accepted and rejected lines per landing file.
WITH t AS (
    SELECT file_name, line_no, received_at,
           nullif(regexp_replace(refill_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS refill_id,
           nullif(regexp_replace(rx_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS rx_id,
           nullif(regexp_replace(patient_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS patient_id,
           nullif(regexp_replace(drug_class, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS drug_class,
           regexp_replace(fill_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS fd,
           regexp_replace(days_supply, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS ds,
           regexp_replace(refill_number, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS rn
    FROM refill_feed
),
parsed AS (
    SELECT file_name, line_no, received_at, refill_id, rx_id, patient_id, drug_class,
           CASE WHEN regexp_full_match(fd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(fd, '%Y-%m-%d')::DATE END AS fill_date,
           CASE WHEN regexp_full_match(ds, '[0-9]+') AND TRY_CAST(ds AS HUGEINT) BETWEEN 1 AND 2147483647
                THEN TRY_CAST(ds AS INTEGER) END AS days_supply,
           CASE WHEN regexp_full_match(rn, '[0-9]+') AND TRY_CAST(rn AS HUGEINT) BETWEEN 0 AND 2147483647
                THEN TRY_CAST(rn AS INTEGER) END AS refill_number
    FROM t
),
judged AS (
    SELECT *, CASE WHEN refill_id IS NULL OR rx_id IS NULL OR patient_id IS NULL THEN 'missing_id'
                   WHEN fill_date IS NULL THEN 'bad_fill_date'
                   WHEN days_supply IS NULL THEN 'bad_days_supply' END AS reject_reason
    FROM parsed
)
SELECT file_name, min(received_at) AS received_at, count(*) AS n_lines,
       count(*) FILTER (WHERE reject_reason IS NULL) AS n_accepted,
       count(*) FILTER (WHERE reject_reason = 'missing_id') AS n_missing_id,
       count(*) FILTER (WHERE reject_reason = 'bad_fill_date') AS n_bad_fill_date,
       count(*) FILTER (WHERE reject_reason = 'bad_days_supply') AS n_bad_days_supply
FROM judged GROUP BY file_name
