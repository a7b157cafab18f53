-- Covered months are listed one by one; consecutive ones share their offset from their row number.
-- uses: counting_spans
WITH months AS (
    SELECT DISTINCT person_id, payer, data_source, payment_year, step, first_day
    FROM (SELECT *, (make_date(payment_year - 1, 1, 1) + to_months(step::INT))::DATE AS first_day
          FROM (SELECT *, unnest(range(24)) AS step FROM counting_spans))
    WHERE last_day(first_day) >= enrollment_start_date AND coalesce(first_day <= enrollment_end_date, true)
), runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY person_id, payer, data_source, payment_year ORDER BY step) AS run
    FROM months
)
SELECT person_id, payer, data_source, payment_year,
       min(first_day) AS start_month, max(first_day) AS end_month, count(*)::INT AS coverage_months
FROM runs
GROUP BY person_id, payer, data_source, payment_year, run
