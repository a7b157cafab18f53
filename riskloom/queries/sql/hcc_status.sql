-- Claim-level evidence with each gap that fits it, or with the verdicts on its claim if none does.
-- uses: hcc_evidence_enriched, gap_resolution, recapturable_hccs
WITH tracked AS MATERIALIZED (
    SELECT *, row_number() OVER () AS evidence_id, ifnull(claim_id, '') AS claim_key
    FROM hcc_evidence_enriched WHERE eligible_bene_flag = 1
), explained AS (
    SELECT e.* REPLACE (g.suspect_hcc_flag AS suspect_hcc_flag), payment_year, gap_status, filtered_by_hierarchy_flag
    FROM tracked e JOIN gap_resolution g USING (person_id, payer, data_source, model_version, hcc_code)
    WHERE payment_year - collection_year = if(gap_status = 'open' AND e.hcc_type = 'coded', 2, 1)
), unexplained AS (
    SELECT e.*, collection_year + 1, 'ineligible for recapture', ifnull(filtered_by_hierarchy_flag, 0)
    FROM tracked e
    LEFT JOIN (SELECT *, ifnull(claim_id, '') AS claim_key FROM recapturable_hccs)
        USING (person_id, payer, data_source, collection_year, model_version, hcc_code, hcc_hierarchy_group, claim_key)
    WHERE evidence_id NOT IN (SELECT evidence_id FROM explained)
)
SELECT DISTINCT person_id, payer, data_source, payment_year, recorded_date, claim_id, rendering_npi, model_version,
       hcc_code, hcc_description, COLUMNS('^hcc_hierarchy'), suspect_hcc_flag, reason,
       arg_max_null(risk_model_code, recorded_date)
           OVER (PARTITION BY person_id, payer, data_source, payment_year, model_version) AS risk_model_code,
       hcc_type, hcc_source, gap_status, hcc_chronic_flag, recapturable_flag, COLUMNS('^eligible'),
       filtered_by_hierarchy_flag
FROM (FROM explained UNION ALL FROM unexplained)
