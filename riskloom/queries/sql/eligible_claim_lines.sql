-- Accepted lines whose month is a collection period.
-- uses: dated_eligible_lines, collection_periods
SELECT DISTINCT * EXCLUDE (ingest_datetime)
FROM dated_eligible_lines
WHERE last_day(condition_date) IN (SELECT collection_end_date FROM collection_periods)
