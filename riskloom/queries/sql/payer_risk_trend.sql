-- Monthly scores averaged per payer, with and without the segment.
-- uses: risk_scores_monthly
SELECT payer, data_source, payment_year, collection_end_date,
       if(grouping(s.risk_model_code) = 1, 'ALL', s.risk_model_code) AS risk_model_code, count(*) AS members,
       sum((payment_risk_score * 1000)::BIGINT) / (1000 * members) AS mean_score,
       sum(ifnull(s.member_months, 0))::BIGINT AS member_months,
       sum((payment_risk_score_weighted_by_months * 1000)::BIGINT) / (1000 * sum(s.member_months))
           AS weighted_mean_score
FROM risk_scores_monthly s
WHERE payer IS NOT NULL AND payment_risk_score IS NOT NULL
GROUP BY payer, data_source, payment_year, collection_end_date, ROLLUP (s.risk_model_code)
