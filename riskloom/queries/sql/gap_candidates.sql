-- Every gap with its closers and the best of its group, then the closers and untyped rows left over.
-- uses: recapturable_hccs
WITH kept AS (
    SELECT DISTINCT person_id, payer, data_source, collection_year, model_version, hcc_code, risk_model_code,
           hcc_type, hcc_source, suspect_hcc_flag, hcc_hierarchy_group AS family, hcc_hierarchy_group_rank AS severity
    FROM recapturable_hccs WHERE filtered_by_hierarchy_flag = 0
), closers AS (
    FROM kept WHERE hcc_type IN ('coded', 'captured')
), best AS (
    SELECT person_id, payer, data_source, collection_year, model_version, family,
           hcc_code AS best_code, severity AS best_severity
    FROM closers WHERE family <> 'no hierarchy'
    QUALIFY rank() OVER (PARTITION BY person_id, payer, data_source, collection_year, model_version, family
                         ORDER BY severity) = 1
), due AS (
    FROM (SELECT * REPLACE (collection_year + (hcc_type = 'coded')::INT AS collection_year)
          FROM kept WHERE hcc_type IN ('coded', 'suspect'))
    LEFT JOIN best USING (person_id, payer, data_source, collection_year, model_version, family)
)
SELECT person_id, payer, data_source, hcc_code, c.hcc_code AS closing_hcc_code, hcc_code AS gap_hcc_code,
       best_code AS best_current_year_hcc_code, ifnull(c.risk_model_code, d.risk_model_code) AS risk_model_code,
       model_version, collection_year, 1 AS recapturable_flag, ifnull(c.hcc_type, d.hcc_type) AS hcc_type,
       ifnull(c.hcc_source, d.hcc_source) AS hcc_source,
       CASE WHEN best_severity < d.severity THEN 'closed - higher coefficient hcc in hierarchy group'
            WHEN c.hcc_type IS NOT NULL THEN 'closed'
            WHEN best_severity > d.severity THEN 'closed - lower coefficient hcc in hierarchy group'
            ELSE 'open' END AS gap_status,
       greatest(c.suspect_hcc_flag, d.suspect_hcc_flag) AS suspect_hcc_flag,
       ifnull(c.family, d.family) AS hcc_hierarchy_group, ifnull(c.severity, d.severity) AS hcc_hierarchy_group_rank
FROM due d
LEFT JOIN closers c USING (person_id, payer, data_source, collection_year, model_version, hcc_code)
UNION
SELECT person_id, payer, data_source, hcc_code, hcc_code, NULL, NULL, risk_model_code, model_version,
       collection_year, 1, hcc_type, hcc_source, 'new', suspect_hcc_flag, family, severity
FROM (FROM closers ANTI JOIN due USING (person_id, payer, data_source, collection_year, model_version, hcc_code)
      UNION ALL
      FROM kept WHERE hcc_type IS NULL)
