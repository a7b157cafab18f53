-- The exact percentiles, read off each payer's sorted scores.
-- uses: risk_scores_monthly
SELECT * EXCLUDE (scores), scores[(members * 10 + 99) // 100] AS p10, scores[(members * 50 + 99) // 100] AS p50,
       scores[(members * 90 + 99) // 100] AS p90, scores[(members * 99 + 99) // 100] AS p99
FROM (SELECT payer, data_source, payment_year, collection_end_date, count(*) AS members,
             list_sort(list(payment_risk_score)) AS scores
      FROM risk_scores_monthly WHERE payer IS NOT NULL AND payment_risk_score IS NOT NULL GROUP BY ALL)
