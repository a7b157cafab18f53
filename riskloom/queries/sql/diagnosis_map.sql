-- The HCCs of each diagnosis code and payment year.
-- uses: code_set_forward_fill
SELECT payment_year, code AS condition_code, model_version, hcc_code
FROM code_set_forward_fill
WHERE set_name = 'icd_mappings'
