-- Observations under their normalized code, else the feed's own.
SELECT person_id, 'clinical source' AS payer, data_source, observation_date,
       lower(ifnull(normalized_code_type, source_code_type)) AS code_type,
       ifnull(normalized_code, source_code) AS code, result
FROM observations
