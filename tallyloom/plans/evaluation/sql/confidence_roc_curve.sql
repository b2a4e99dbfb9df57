-- The area comes from the rank-sum statistic, independently of the curve.
WITH ranked AS (
    SELECT confidence, true_label = pred_label AS is_hit,
           rank() OVER (ORDER BY confidence) + (count(*) OVER (PARTITION BY confidence) - 1) / 2
               AS middle_rank
    FROM image_predictions
), totals AS (
    SELECT nullif(count(*) FILTER (is_hit), 0) AS hits,
           nullif(count(*) FILTER (NOT is_hit), 0) AS misses,
           (sum(middle_rank) FILTER (is_hit) - hits * (hits + 1) / 2) / (hits * misses) AS auc
    FROM ranked
)
SELECT *, true_positives / (SELECT hits FROM totals) AS tpr,
       false_positives / (SELECT misses FROM totals) AS fpr, (SELECT auc FROM totals) AS auc
FROM (SELECT confidence AS threshold,
             (sum(count(*) FILTER (is_hit)) OVER surer)::BIGINT AS true_positives,
             (sum(count(*) FILTER (NOT is_hit)) OVER surer)::BIGINT AS false_positives
      FROM ranked GROUP BY confidence
      WINDOW surer AS (ORDER BY confidence DESC))
