-- Different month texts per member and year.
SELECT person_id, payer, data_source, year_month[1:4]::INT AS calendar_year,
       count(DISTINCT year_month)::INT AS member_months
FROM member_months
WHERE regexp_matches(year_month, '^[0-9]{4}')
GROUP BY ALL
