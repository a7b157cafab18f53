-- Raw scores of both versions side by side, in the years that have rates for both.
-- uses: year_end_raw_scores, exact_rates
SELECT payer, data_source, payment_year, risk_model_code, count(*) AS members, avg(a.raw) AS mean_v24,
       avg(b.raw) AS mean_v28, count(*) FILTER (b.raw > a.raw) AS members_up,
       count(*) FILTER (b.raw < a.raw) AS members_down
FROM year_end_raw_scores a
JOIN year_end_raw_scores b USING (person_id, payer, data_source, payment_year, risk_model_code)
WHERE a.model_version = 'V24' AND b.model_version = 'V28' AND a.raw + b.raw IS NOT NULL
  AND payment_year IN (SELECT payment_year FROM exact_rates WHERE model_version = 'V24'
                       INTERSECT SELECT payment_year FROM exact_rates WHERE model_version = 'V28')
GROUP BY ALL
