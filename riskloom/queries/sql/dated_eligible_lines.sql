-- Claim lines of an accepted kind, whether or not their date lies in a collection period.
-- uses: code_set_forward_fill
WITH dated AS (
    SELECT *, coalesce(claim_end_date, claim_start_date) AS condition_date FROM medical_claims
), judged AS (
    SELECT *, EXISTS (SELECT 1 FROM code_set_forward_fill s
                      WHERE s.set_name = 'cpt_hcpcs' AND s.code = hcpcs_code
                        AND s.payment_year = year(condition_date)) AS listed
    FROM dated
)
SELECT person_id, payer, data_source, claim_id, claim_line_number,
       CASE WHEN claim_type = 'professional' AND listed THEN 'professional'
            WHEN claim_type = 'institutional' AND regexp_matches(bill_type_code, '^(11|41)') THEN 'inpatient'
            WHEN claim_type = 'institutional' AND regexp_matches(bill_type_code, '^(12|13|43|71|73|76|77|85)')
             AND listed THEN 'outpatient' END AS claim_class,
       condition_date, (year(condition_date) + 1)::INT AS payment_year, ingest_datetime
FROM judged
WHERE claim_class IS NOT NULL AND condition_date IS NOT NULL
