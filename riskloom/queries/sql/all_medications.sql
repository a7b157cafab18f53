-- Pharmacy claims, and each code that a charted medication gives.
WITH charted AS (SELECT *, 'clinical source' AS payer FROM medications)
SELECT person_id, payer, data_source, ifnull(dispensing_date, paid_date) AS dispensing_date,
       ndc_code AS drug_code, 'ndc' AS code_system
FROM pharmacy_claims
UNION ALL
SELECT person_id, payer, data_source, dispensing_date, drug_code, code_system
FROM (UNPIVOT charted ON ndc_code AS ndc, rxnorm_code AS rxnorm INTO NAME code_system VALUE drug_code)
UNION ALL
SELECT person_id, payer, data_source, dispensing_date, source_code, lower(source_code_type)
FROM charted
WHERE lower(source_code_type) IN ('ndc', 'rxnorm')
