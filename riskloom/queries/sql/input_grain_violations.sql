-- Declared keys that several rows share.
-- uses: staged_eligibility
SELECT 'medical_claims' AS table_name, person_id, payer, data_source, claim_id, claim_line_number,
       NULL::DATE AS enrollment_start_date, NULL::DATE AS enrollment_end_date,
       count(*) AS row_count, count(DISTINCT line) AS distinct_rows
FROM medical_claims line GROUP BY ALL HAVING row_count > 1
UNION ALL
SELECT 'eligibility', person_id, payer, data_source, NULL, NULL, enrollment_start_date, enrollment_end_date,
       count(*) AS row_count, count(*)
FROM staged_eligibility GROUP BY ALL HAVING row_count > 1
