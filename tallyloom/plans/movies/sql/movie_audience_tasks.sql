WITH rated AS (
    SELECT * FROM movie_ratings JOIN viewers USING (user_id) JOIN movies USING (movie_id)
), by_genre AS (
    SELECT *, unnest(string_split(genres, '|')) AS genre FROM rated
), romances AS (
    SELECT movie_id, count(*) AS n,
           round(10000 * count(*) FILTER (gender = 'F') / count(*)) / 100 AS female_pct,
           round(100 * sum(rating) / count(rating)) / 100 AS avg_rating
    FROM rated
    WHERE genres LIKE '%Romance%'
      AND TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER) >= 1990
    GROUP BY movie_id
), ranked AS (
    SELECT 1 AS task, occupation,
           row_number() OVER (PARTITION BY occupation ORDER BY count(*) DESC, genre) AS position,
           genre AS item, count(*) AS n, NULL::DOUBLE AS female_pct, NULL::DOUBLE AS avg_rating
    FROM by_genre GROUP BY occupation, genre
    UNION ALL
    SELECT 2, NULL, row_number() OVER (ORDER BY count(*) DESC, genre), genre, count(*), NULL, NULL
    FROM by_genre WHERE gender = 'M' AND age BETWEEN 25 AND 34 GROUP BY genre
    UNION ALL
    SELECT 3, NULL,
           row_number() OVER (ORDER BY female_pct DESC, avg_rating DESC NULLS LAST, movie_id),
           movie_id::VARCHAR, n, female_pct, avg_rating
    FROM romances WHERE female_pct > 60
)
SELECT * REPLACE (position::INTEGER AS position)
FROM ranked
WHERE position <= if(task = 3, 10, 3)
