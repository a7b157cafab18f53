-- Distinct diagnoses.
SELECT DISTINCT * EXCLUDE (condition_rank, ingest_datetime) FROM diagnoses
