WITH found AS (
    SELECT card_id,
           regexp_extract(pay, '([0-9.]+)千[-~至到]([0-9.]+)万', ['a', 'b']) AS mixed,
           regexp_extract(pay, '([0-9.]+)[-~至到]([0-9.]+)(万?)', ['a', 'b', 'unit']) AS span,
           regexp_extract(pay, '([0-9.]+)([万千Kk])以上', ['a', 'unit']) AS above
    FROM (SELECT card_id,
                 regexp_replace(replace(salary_text, ' ', ''), '·1[3-6]薪|/月', '', 'g') AS pay
          FROM job_cards)
), numbers AS (
    SELECT *, TRY_CAST([mixed.a, mixed.b, span.a, span.b, above.a] AS DECIMAL(34, 20)[]) AS v
    FROM found
), ranges AS (
    SELECT card_id, list_transform(
        CASE WHEN mixed.a <> '' THEN [v[1], 10 * v[2]]
             WHEN span.a <> '' AND v[3] IS DISTINCT FROM 0 AND v[4] IS DISTINCT FROM 0
                 THEN if(span.unit = '万', [10 * v[3], 10 * v[4]], [v[3], v[4]])
             WHEN above.a <> '' THEN if(above.unit = '万', [10 * v[5], 20 * v[5]], [v[5], 2 * v[5]])
        END, lambda x: TRY_CAST(floor(x) AS INTEGER)) AS ends
    FROM numbers
)
SELECT card_id, if(list_count(ends) = 2, ends[1], NULL) AS salary_lower,
       if(list_count(ends) = 2, ends[2], NULL) AS salary_high
FROM ranges
