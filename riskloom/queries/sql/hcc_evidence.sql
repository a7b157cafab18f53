-- Billed HCCs and the suspects of the clinical rules.
-- uses: condition_hccs, eligible_conditions_monthly, suspect_list_all
WITH found AS (
    SELECT person_id, payer, data_source, recorded_date, model_version, claim_id, hcc_code, hcc_description,
           0 AS suspect_hcc_flag, ifnull(backed, 0) AS eligible_claim_flag, 'prior coding history' AS reason,
           'coded' AS hcc_type
    FROM condition_hccs
    LEFT JOIN (SELECT DISTINCT person_id, payer, data_source, claim_id, 1 AS backed FROM eligible_conditions_monthly)
        USING (person_id, payer, data_source, claim_id)
    WHERE hcc_code IS NOT NULL AND lower(condition_type) IN ('billing_diagnosis', 'discharge_diagnosis')
    UNION
    SELECT person_id, payer, data_source, suspect_date, model_version, NULL, hcc_code, hcc_description,
           1, 1, reason, 'suspect'
    FROM suspect_list_all
    WHERE reason <> 'Prior coding history'
)
SELECT person_id, payer, data_source, year(recorded_date)::INT AS collection_year,
       * EXCLUDE (person_id, payer, data_source), 'payer' AS hcc_source
FROM found
WHERE model_version <> 'V24' OR recorded_date IS NULL OR recorded_date < DATE '2025-01-01'
