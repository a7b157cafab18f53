-- Every month from January of the first claim's year through the month of the last claim.
SELECT make_date(year(first_day), 1, 1) AS collection_start_date,
       last_day(first_day) AS collection_end_date,
       year(first_day)::INT AS collection_year,
       (year(first_day) + 1)::INT AS payment_year
FROM (SELECT unnest(generate_series(make_date(year(min(claim_end_date)), 1, 1), max(claim_end_date),
                                    INTERVAL 1 MONTH))::DATE AS first_day
      FROM medical_claims)
