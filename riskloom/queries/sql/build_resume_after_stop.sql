-- The risk tables come from the first run, all others from the second.
-- uses: full_build
SELECT table_name, row_count, if(mart = 'risk', 1, 2) AS built_in_run FROM full_build
