WITH studied AS (
    SELECT user_id, subject_id FROM study_logs JOIN platform_users ON creator = username
    WHERE subject_id IS NOT NULL
), rated AS (
    SELECT user_id, subject_id FROM subject_ratings
), relations AS (
    SELECT *, 'both' AS relation FROM (FROM studied INTERSECT FROM rated)
    UNION ALL SELECT *, 'studied_only' FROM (FROM studied EXCEPT FROM rated)
    UNION ALL SELECT *, 'rated_only' FROM (FROM rated EXCEPT FROM studied)
)
SELECT user_id, subject_id, relation, count(*) AS occurrences
FROM relations JOIN (FROM studied UNION ALL FROM rated) USING (user_id, subject_id)
GROUP BY ALL
