WITH found AS (
    SELECT card_id,
           regexp_extract(pay, '([0-9.]+)-([0-9.]+)元/天', ['a', 'b']) AS daily,
           regexp_extract(pay, '^([0-9]+)[-~至到]([0-9]+)元$', ['a', 'b']) AS yuan,
           regexp_extract(pay, '([0-9.]+)千[-~至到]([0-9.]+)万', ['a', 'b']) AS mixed,
           regexp_extract(pay, '^([0-9.]+)[-~至到]([0-9.]+)([万千Kk]?)$', ['a', 'b', 'unit']) AS span,
           regexp_extract(pay, '([0-9.]+)([万Kk])以上', ['a', 'unit']) AS above
    FROM (SELECT card_id, regexp_replace(replace(salary_text, ' ', ''), '·[0-9]+薪', '', 'g') AS pay
          FROM job_cards)
), numbers AS (
    SELECT *, TRY_CAST([daily.a, daily.b, yuan.a, yuan.b, mixed.a, mixed.b, span.a, span.b, above.a]
                       AS DECIMAL(34, 20)[]) AS v
    FROM found
), ranges AS (
    SELECT card_id, coalesce(yuan.a <> '' OR span.a <> '', false) AS is_bounded, list_transform(
        CASE WHEN daily.a <> '' THEN if(v[1] + v[2] IS NULL, NULL,
                 [greatest(floor(v[2])::BIGINT * 154 // 10000, 1),
                  greatest(floor(v[2])::BIGINT * 22 // 1000, 2)])
             WHEN yuan.a <> '' THEN [v[3]::BIGINT // 1000, v[4]::BIGINT // 1000]
             WHEN mixed.a <> '' THEN [v[5], 10 * v[6]]
             WHEN span.a <> '' THEN if(span.unit = '万', [10 * v[7], 10 * v[8]], [v[7], v[8]])
             WHEN above.unit = '万' THEN [10 * v[9], 2 * floor(10 * v[9])::BIGINT]
             WHEN above.a <> '' THEN [v[9], 2 * floor(v[9])::BIGINT]
        END, lambda x: TRY_CAST(floor(x) AS INTEGER)) AS ends
    FROM numbers
)
SELECT card_id, pay[1] AS salary_lower, pay[2] AS salary_high
FROM (SELECT card_id,
             CASE WHEN list_count(ends) < 2 THEN NULL
                  WHEN NOT is_bounded THEN ends
                  WHEN list_min(ends) >= 1 AND list_max(ends) <= 499 THEN list_sort(ends) END AS pay
      FROM ranges)
