-- The monthly counts added up per year.
-- uses: recapture_rates_monthly
SELECT payer, data_source, payment_year, COLUMNS('^no_suspects'),
       no_suspects_closed_hccs / no_suspects_total_hccs AS no_suspects_recapture_rate,
       closed_hccs, open_hccs, total_hccs, closed_hccs / total_hccs AS recapture_rate
FROM (SELECT payer, data_source, payment_year, sum(COLUMNS('.*_hccs'))::BIGINT AS '\0'
      FROM recapture_rates_monthly GROUP BY ALL)
