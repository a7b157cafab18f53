-- The paid V28 HCCs on each December 31, which suggestions and cohorts are made from.
-- uses: hcc_hierarchy
SELECT person_id, payer, data_source, year(collection_end_date) AS collection_year, hcc_code
FROM hcc_hierarchy
WHERE model_version = 'V28' AND month(collection_end_date) = 12
