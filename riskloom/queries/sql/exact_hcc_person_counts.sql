-- The distinct persons per HCC that the sketches estimate.
-- uses: condition_hccs
SELECT model_version, hcc_code, ifnull(year(recorded_date), 0)::INT AS recorded_year,
       count(DISTINCT (person_id, data_source)) AS persons
FROM condition_hccs
WHERE hcc_code IS NOT NULL
GROUP BY model_version, hcc_code, ROLLUP (year(recorded_date))
