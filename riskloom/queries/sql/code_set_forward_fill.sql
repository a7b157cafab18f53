-- The two yearly lists, each with its newest edition repeated under the following year.
WITH editions AS (
    SELECT *, false AS carried_forward FROM code_sets
    UNION ALL
    SELECT c.* REPLACE (c.payment_year + 1 AS payment_year), true
    FROM code_sets c
    WHERE c.payment_year = (SELECT max(payment_year) FROM code_sets WHERE set_name = c.set_name)
), entries AS (
    SELECT set_name, payment_year, hcpcs_cpt_code AS code, NULL::VARCHAR AS model_version,
           NULL::VARCHAR AS hcc_code, carried_forward
    FROM editions WHERE set_name = 'cpt_hcpcs'
    UNION
    SELECT set_name, payment_year, diagnosis_code, 'V24', hcc_v24, carried_forward
    FROM editions WHERE set_name = 'icd_mappings' AND hcc_v24_flag = 'Yes' AND hcc_v24 IS NOT NULL
    UNION
    SELECT set_name, payment_year, diagnosis_code, 'V28', hcc_v28, carried_forward
    FROM editions WHERE set_name = 'icd_mappings' AND hcc_v28_flag = 'Yes' AND hcc_v28 IS NOT NULL
)
SELECT * FROM entries WHERE payment_year IS NOT NULL AND code IS NOT NULL
