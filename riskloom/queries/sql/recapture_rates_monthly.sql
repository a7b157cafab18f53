-- Due HCCs counted in the month of their earliest coding.
-- uses: hcc_status
WITH due AS (
    SELECT DISTINCT ON (person_id, payer, data_source, payment_year, model_version, hcc_code)
           payer, data_source, payment_year, make_date(payment_year, month(recorded_date), 1) AS payment_year_month,
           ('closed' IN gap_status)::INT AS is_closed, (gap_status = 'open')::INT AS is_open,
           if(suspect_hcc_flag = 0, 1, NULL) AS is_plain
    FROM hcc_status
    WHERE hcc_type IN ('coded', 'captured') AND recapturable_flag = 1 AND filtered_by_hierarchy_flag = 0
      AND gap_status <> 'new' AND gap_status <> 'ineligible for recapture'
    ORDER BY recorded_date
)
SELECT payer, data_source, payment_year, payment_year_month,
       sum(is_plain * is_closed)::BIGINT AS no_suspects_closed_hccs,
       sum(is_plain * is_open)::BIGINT AS no_suspects_open_hccs,
       sum(is_plain)::BIGINT AS no_suspects_total_hccs, avg(is_plain * is_closed) AS no_suspects_recapture_rate,
       sum(is_closed)::BIGINT AS closed_hccs, sum(is_open)::BIGINT AS open_hccs, count(*) AS total_hccs,
       avg(is_closed) AS recapture_rate
FROM due
GROUP BY ALL
