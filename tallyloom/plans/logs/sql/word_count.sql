SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_split_to_array(text, '[ \n\r]')) AS word FROM documents)
WHERE word <> ''
GROUP BY word
