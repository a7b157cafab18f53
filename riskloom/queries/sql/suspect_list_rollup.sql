-- The newest open evidence per member and HCC.
-- uses: suspect_list_open
SELECT DISTINCT ON (person_id, payer, data_source, model_version, hcc_code)
       * EXCLUDE (suspect_date), suspect_date AS latest_suspect_date
FROM suspect_list_open
ORDER BY suspect_date DESC NULLS LAST, reason, contributing_factor NULLS LAST
