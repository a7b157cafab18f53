-- Suspects that are not known to be billed this year.
-- uses: suspect_list_all
SELECT * EXCLUDE (current_year_billed) FROM suspect_list_all WHERE current_year_billed IS DISTINCT FROM true
