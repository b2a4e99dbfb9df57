WITH pieces AS (
    SELECT keyword, city, card_id, trim(unnest(string_split(tags, '/')), ' ') AS tag,
           generate_subscripts(string_split(tags, '/'), 1) AS place
    FROM job_cards
)
SELECT keyword, city, count(*) AS tag_count,
       array_to_string(list(tag ORDER BY card_id, place)[:30], '/') AS benefits
FROM (SELECT DISTINCT ON (keyword, city, tag) * FROM pieces
      WHERE length(tag) BETWEEN 2 AND 15 ORDER BY card_id, place)
GROUP BY keyword, city
