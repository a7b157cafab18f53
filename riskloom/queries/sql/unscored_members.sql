-- Enrolled members without a demographic factor in the year's last period.
-- uses: counting_spans, year_ends, member_demographics, demographic_factors
WITH enrolled AS (
    SELECT DISTINCT person_id, payer, data_source, payment_year FROM counting_spans
    EXCEPT
    SELECT person_id, payer, data_source, payment_year FROM demographic_factors NATURAL JOIN year_ends
)
SELECT e.*,
       CASE WHEN p.person_id IS NULL THEN 'no_patient' WHEN birth_date IS NULL THEN 'no_birth_date'
            WHEN enrollment_status NOT IN ('New', 'Continuing', 'Institutional') THEN 'unsupported_status'
            WHEN gender IS NULL THEN 'no_gender' WHEN age_group IS NULL THEN 'no_age_group'
            WHEN enrollment_status <> 'Continuing' THEN 'no_factor' WHEN orec IS NULL THEN 'no_orec'
            WHEN institutional_status = 'Yes' THEN 'continuing_institutional' ELSE 'no_factor' END AS reason
FROM enrolled e
LEFT JOIN patients p ON p.person_id = e.person_id AND p.data_source = e.data_source
LEFT JOIN (FROM member_demographics NATURAL JOIN year_ends) m
  ON m.person_id = e.person_id AND m.payer IS NOT DISTINCT FROM e.payer AND m.data_source = e.data_source
 AND m.payment_year = e.payment_year
