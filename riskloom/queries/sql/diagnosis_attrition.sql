-- Each diagnosis row and version with the first rule that it fails, counted.
-- uses: eligible_claim_lines, year_ends, diagnosis_map, demographic_factors, hcc_hierarchy, disease_factors
WITH claims AS (
    SELECT person_id, payer, data_source, claim_id, true AS has_line, min(payment_year) AS payment_year
    FROM (SELECT DISTINCT person_id, payer, data_source, claim_id FROM medical_claims)
    LEFT JOIN eligible_claim_lines USING (person_id, payer, data_source, claim_id)
    GROUP BY person_id, payer, data_source, claim_id
), judged AS (
    SELECT person_id, payer, data_source, year(recorded_date)::INT AS recorded_year, model_version,
           CASE WHEN code_system IS DISTINCT FROM 'icd-10-cm' THEN 'not_icd'
                WHEN condition_code IS NULL THEN 'no_code'
                WHEN count(has_line) = 0 THEN 'no_claim'
                WHEN count(payment_year) = 0 THEN 'ineligible_claim'
                WHEN count(hcc_code) = 0 THEN 'unmapped'
                WHEN count(scored.person_id) = 0 THEN 'unscored_member'
                WHEN count(surviving.person_id) = 0 THEN 'overridden'
                WHEN count(priced.person_id) = 0 THEN 'no_factor'
                ELSE 'paid' END AS outcome
    FROM (SELECT *, normalized_code AS condition_code, unnest(['V24', 'V28']) AS model_version
          FROM (SELECT *, row_number() OVER () AS number FROM diagnoses))
    LEFT JOIN claims USING (person_id, payer, data_source, claim_id)
    LEFT JOIN year_ends USING (payment_year)
    LEFT JOIN diagnosis_map USING (payment_year, condition_code, model_version)
    LEFT JOIN demographic_factors scored
        USING (person_id, payer, data_source, payment_year, collection_end_date, model_version)
    LEFT JOIN hcc_hierarchy surviving
        USING (person_id, payer, data_source, payment_year, collection_end_date, model_version, hcc_code)
    LEFT JOIN disease_factors priced
        USING (person_id, payer, data_source, payment_year, collection_end_date, model_version, hcc_code)
    GROUP BY number, person_id, payer, data_source, recorded_date, model_version, code_system, condition_code
)
SELECT payer, data_source, recorded_year, model_version, outcome,
       count(*) AS diagnosis_rows, count(DISTINCT person_id) AS persons
FROM judged
GROUP BY ALL
