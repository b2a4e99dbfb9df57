WITH cells AS (
    SELECT column_name AS feature, v::HUGEINT AS v, outcome FROM {{account_values}}
    WHERE v IS NOT NULL AND regexp_full_match(column_name, 'limit_bal|age|.*_amt[16]')
), ranges AS (
    SELECT feature, min(v) AS low, max(v) - min(v) AS span FROM cells GROUP BY feature
)
SELECT feature, bin::INTEGER AS bin, low + bin * span / 60 AS bin_start, count(v) AS n,
       count(*) FILTER (outcome = 1) AS defaulted, count(*) FILTER (outcome = 0) AS repaid
FROM (SELECT *, unnest(range(60)) AS bin FROM ranges)
LEFT JOIN (SELECT feature, v, outcome, least(60 * (v - low) // greatest(span, 1), 59) AS bin
           FROM cells JOIN ranges USING (feature)) USING (feature, bin)
GROUP BY ALL
