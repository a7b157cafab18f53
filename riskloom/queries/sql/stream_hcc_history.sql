-- The batch history of members with a payer.
-- uses: hcc_history
SELECT DISTINCT * EXCLUDE (icd_10_cm_code, hcc_description, contributing_factor, suspect_date)
FROM hcc_history
WHERE payer IS NOT NULL
