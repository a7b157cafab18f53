-- Evidence with everything that is looked up about its HCC, claim and member.
-- uses: hcc_evidence, ranked_hccs, demographic_factors, recapture_eligible_members
WITH segments AS (
    SELECT person_id, payer, data_source, model_version, year(collection_end_date) AS collection_year,
           arg_max(risk_model_code, collection_end_date) AS risk_model_code
    FROM demographic_factors GROUP BY ALL
), chronic AS (
    SELECT model_version, hcc_code, chronic_flag FROM code_sets WHERE set_name = 'chronic_hccs' AND chronic_flag = 1
)
SELECT DISTINCT e.*, ifnull(listed_group, 'no hierarchy') AS hcc_hierarchy_group,
       ifnull(listed_rank, 1) AS hcc_hierarchy_group_rank, rendering_npi, chronic_flag AS hcc_chronic_flag,
       ifnull(chronic_flag = eligible_claim_flag, false)::INT AS recapturable_flag, risk_model_code,
       ifnull(tracked, 0) AS eligible_bene_flag
FROM hcc_evidence e
LEFT JOIN ranked_hccs USING (model_version, hcc_code)
LEFT JOIN chronic USING (model_version, hcc_code)
LEFT JOIN medical_claims USING (person_id, payer, data_source, claim_id)
LEFT JOIN segments USING (person_id, payer, data_source, model_version, collection_year)
LEFT JOIN (SELECT *, 1 AS tracked FROM recapture_eligible_members)
    USING (person_id, payer, data_source, collection_year)
