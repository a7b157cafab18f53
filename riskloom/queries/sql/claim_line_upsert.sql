-- The greatest whole row among the last loads of each claim line.
SELECT DISTINCT ON (person_id, payer, data_source, claim_id, claim_line_number) *
FROM medical_claims
ORDER BY ingest_datetime DESC, COLUMNS(*) DESC NULLS LAST
