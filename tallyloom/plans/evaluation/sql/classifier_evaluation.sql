WITH mentions AS (
    SELECT true_label AS class_label, true_name AS name, true AS is_true,
           true_label = pred_label AS is_hit
    FROM image_predictions
    UNION ALL
    SELECT pred_label, pred_name, false, false FROM image_predictions
)
SELECT class_label, printf('%03d', class_label + 1) AS folder, min(name) AS class_name,
       count(*) FILTER (is_true) AS support, count(*) FILTER (NOT is_true) AS predicted,
       count(*) FILTER (is_hit) AS correct,
       if(correct = 0, 0, round(10000 * correct / support) / 10000) AS recall_score,
       if(correct = 0, 0, round(10000 * correct / predicted) / 10000) AS precision_score,
       if(correct = 0, 0, round(20000 * correct / (support + predicted)) / 10000) AS f1_score
FROM (SELECT range::INTEGER AS class_label FROM range(102))
LEFT JOIN mentions USING (class_label)
GROUP BY class_label
