-- Each provider's coded HCCs with the gap that they open, and the provider's own coding a year later.
-- uses: recapturable_hccs, gap_resolution
WITH coded AS (
    SELECT DISTINCT rendering_npi, person_id, payer, data_source, model_version, hcc_code,
           collection_year + 2 AS payment_year
    FROM recapturable_hccs
    WHERE hcc_type = 'coded' AND filtered_by_hierarchy_flag = 0 AND rendering_npi IS NOT NULL
)
SELECT rendering_npi, payer, data_source, model_version, payment_year, count(*) AS due_hccs,
       count(*) FILTER (gap_status LIKE 'closed%') AS closed_hccs, count(again) AS self_recoded_hccs,
       avg((gap_status LIKE 'closed%')::INT) AS recapture_rate
FROM coded
NATURAL JOIN gap_resolution
NATURAL LEFT JOIN (SELECT * REPLACE (payment_year - 1 AS payment_year), true AS again FROM coded)
GROUP BY ALL
