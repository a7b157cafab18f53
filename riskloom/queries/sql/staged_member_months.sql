-- Distinct enrolled months.
SELECT DISTINCT * EXCLUDE (plan_name) FROM member_months
