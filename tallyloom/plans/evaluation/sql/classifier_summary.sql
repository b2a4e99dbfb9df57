WITH classes AS (
    SELECT class_label, recall_score, if(correct = 0, 0, correct / support) AS r,
           if(correct = 0, 0, correct / predicted) AS p
    FROM {{classifier_evaluation}}
), totals AS (
    SELECT count(*) AS samples, count(*) FILTER (true_label = pred_label) AS correct,
           if(correct = 0, 0, round(10000 * correct / samples) / 100) AS accuracy_pct
    FROM image_predictions
)
SELECT (SELECT samples FROM totals) AS samples, (SELECT correct FROM totals) AS correct,
       (SELECT accuracy_pct FROM totals) AS accuracy_pct,
       round(100 * avg(r), 2) AS avg_recall_pct, round(100 * avg(p), 2) AS avg_precision_pct,
       round(100 * avg(if(r = 0, 0, 2 * p * r / (p + r))), 2) AS avg_f1_pct,
       count(*) FILTER (r >= 0.9) AS recall_ge90, count(*) FILTER (r >= 0.5) AS recall_ge50,
       count(*) FILTER (r < 0.3) AS recall_lt30,
       coalesce(list(class_label ORDER BY class_label) FILTER (recall_score = 1), [])
           AS perfect_classes,
       first(class_label ORDER BY recall_score, class_label) AS worst_class,
       min(recall_score) AS worst_recall
FROM classes
