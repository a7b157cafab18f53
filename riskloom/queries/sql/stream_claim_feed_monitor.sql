-- Claim rows counted per feed and month of loading; a line's first row is its new one.
WITH loads AS (
    SELECT data_source, make_timestamp(epoch_us(ingest_datetime))::DATE AS loaded_on,
           coalesce(claim_end_date, claim_start_date) AS service_date,
           row_number() OVER (PARTITION BY person_id, payer, data_source, claim_id, claim_line_number
                              ORDER BY ingest_datetime) AS copy
    FROM medical_claims
)
SELECT data_source, date_trunc('month', loaded_on)::DATE AS ingest_month, count(*) AS received_rows,
       count(*) FILTER (copy = 1) AS new_lines, count(*) FILTER (copy > 1) AS resent_rows,
       count(*) - count(service_date) AS undated_rows, count(*) FILTER (loaded_on - service_date > 90) AS late_rows
FROM loads
GROUP BY ALL
