-- Codes with at least half a percent of their feed's unmapped conditions.
-- uses: condition_hccs
SELECT data_source, icd_10_cm_code, count(*) AS approx_rows,
       (sum(count(*)) OVER (PARTITION BY data_source))::BIGINT AS total_rows
FROM condition_hccs
WHERE hcc_code IS NULL AND icd_10_cm_code IS NOT NULL AND recorded_date IS NOT NULL
GROUP BY data_source, icd_10_cm_code
QUALIFY approx_rows * 200 >= total_rows
