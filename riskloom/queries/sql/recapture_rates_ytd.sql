-- Each month against all months of its year.
-- uses: recapture_rates_monthly
SELECT *, ytd_closed_hccs / yearly_total_hccs AS ytd_recapture_rate
FROM (SELECT payer, data_source, payment_year, m.payment_year_month, m.closed_hccs AS monthly_closed_hccs,
             m.open_hccs AS monthly_open_hccs, m.total_hccs AS monthly_total_hccs,
             m.recapture_rate AS monthly_recapture_rate,
             sum(y.closed_hccs) FILTER (y.payment_year_month <= m.payment_year_month)::BIGINT AS ytd_closed_hccs,
             sum(y.open_hccs) FILTER (y.payment_year_month <= m.payment_year_month)::BIGINT AS ytd_open_hccs,
             sum(y.total_hccs)::BIGINT AS yearly_total_hccs
      FROM recapture_rates_monthly m JOIN recapture_rates_monthly y USING (payer, data_source, payment_year)
      GROUP BY ALL)
