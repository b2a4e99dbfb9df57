SELECT conv_id,
       row_number() OVER (PARTITION BY conv_id ORDER BY count(*) DESC, word)::INTEGER AS position,
       word, conv_id || '_' || word AS hot_key, count(*) AS n
FROM (SELECT conv_id, unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+')) AS word
      FROM conversations WHERE role = 'user')
GROUP BY conv_id, word
QUALIFY position <= 5
