-- Members and years with a period that has an age band and no kidney-failure status.
-- uses: member_demographics
SELECT DISTINCT person_id, payer, data_source, year(collection_end_date)::INT AS collection_year
FROM member_demographics
WHERE age_group IS NOT NULL AND enrollment_status <> 'ESRD'
