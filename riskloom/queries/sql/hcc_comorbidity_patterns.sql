-- Pairs and triples of V28 HCCs at the end of 2025, by self-joins.
-- uses: hcc_hierarchy
WITH held AS (
    SELECT [person_id, payer, data_source] AS member, hcc_code,
           count(DISTINCT member) OVER () AS everyone, count(*) OVER (PARTITION BY hcc_code) AS holders
    FROM hcc_hierarchy WHERE model_version = 'V28' AND collection_end_date = '2025-12-31'
), pairs AS (
    SELECT member, everyone, [a.hcc_code, b.hcc_code] AS codes, a.holders / everyone * b.holders / everyone AS chance
    FROM held a JOIN held b USING (member, everyone) WHERE a.hcc_code < b.hcc_code
), combinations AS (
    FROM pairs
    UNION ALL
    SELECT member, everyone, list_append(codes, hcc_code), chance * holders / everyone
    FROM pairs JOIN held USING (member, everyone) WHERE codes[2] < hcc_code
)
SELECT array_to_string(codes, ',') AS hcc_codes, len(codes)::INT AS set_size, count(*) AS members,
       members / everyone AS support, support / chance AS lift
FROM combinations
GROUP BY codes, everyone, chance
HAVING members >= 2 AND members * 500 >= everyone
