SELECT *, row_number() OVER (ORDER BY score DESC, raters DESC, subject_id)::INTEGER AS rank
FROM (SELECT subject_id, subject_name, round(10 * sum(rating) / count(rating)) / 10 AS score,
             count(*) AS raters
      FROM subjects JOIN subject_ratings USING (subject_id)
      GROUP BY ALL
      HAVING avg(rating) >= 4)
QUALIFY rank <= 5
