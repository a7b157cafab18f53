-- Distinct spans of Medicare or of an unstated line of business.
SELECT DISTINCT * EXCLUDE (payer_type, plan_name)
FROM eligibility
WHERE lower(coalesce(payer_type, 'medicare')) = 'medicare'
