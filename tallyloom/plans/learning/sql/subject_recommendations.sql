WITH rated AS (
    SELECT subject_id, subject_name, rating FROM subjects JOIN subject_ratings USING (subject_id)
), liked AS (
    SELECT subject_id, subject_name, round(10 * sum(rating) / count(*)) / 10 AS score,
           count(*) AS raters
    FROM rated WHERE rating >= 4 GROUP BY ALL
), hot AS (
    SELECT subject_id, subject_name, round(10 * sum(rating) / count(rating)) / 10 AS score,
           count(*) AS raters
    FROM rated GROUP BY ALL HAVING avg(rating) >= 4
    ORDER BY score DESC, raters DESC, subject_id LIMIT 5
), personal AS (
    SELECT * EXCLUDE (username), 'personal' AS origin
    FROM (SELECT user_id, username, unnest((SELECT list(liked) FROM liked), recursive := true)
          FROM platform_users) offer
    ANTI JOIN study_logs l ON l.creator = offer.username AND l.subject_id = offer.subject_id
), fillers AS (
    SELECT *, 'hot' AS origin
    FROM (SELECT user_id, unnest((SELECT list(hot) FROM hot), recursive := true) FROM platform_users)
    ANTI JOIN personal USING (user_id, subject_name)
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY origin = 'hot', score DESC, raters DESC, subject_id
       )::INTEGER AS position,
       subject_id, score, raters, origin
FROM (FROM personal UNION ALL FROM fillers)
QUALIFY position <= 5
