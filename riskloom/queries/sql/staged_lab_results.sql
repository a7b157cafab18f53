-- Distinct lab results under the code of their own level.
WITH levelled AS (
    SELECT *, if(normalized_component_code IS NULL AND source_component_code IS NULL,
                 [normalized_order_type, source_order_type, normalized_order_code, source_order_code],
                 [normalized_component_type, source_component_type, normalized_component_code, source_component_code])
                  AS given
    FROM lab_results
)
SELECT DISTINCT lab_result_id, person_id, 'clinical source' AS payer, data_source,
       lower(coalesce(given[1], given[2])) AS code_type, coalesce(given[3], given[4]) AS code,
       status, result, result_datetime
FROM levelled
