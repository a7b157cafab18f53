-- The monthly scores from all claims against those from the claims loaded before 2026.
-- uses: scores_before_2026, risk_scores_monthly
SELECT person_id, payer, data_source, payment_year, collection_end_date,
       if(count(*) = 2, 'update', any_value(side)) AS change_type,
       max(payment_risk_score) FILTER (side = 'delete') AS old_payment_risk_score,
       max(payment_risk_score) FILTER (side = 'insert') AS new_payment_risk_score
FROM (SELECT *, 'delete' AS side FROM (FROM scores_before_2026 EXCEPT FROM risk_scores_monthly)
      UNION ALL
      SELECT *, 'insert' FROM (FROM risk_scores_monthly EXCEPT FROM scores_before_2026))
GROUP BY ALL
