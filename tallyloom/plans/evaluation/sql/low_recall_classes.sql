WITH examples AS (
    SELECT *, count(*) OVER (PARTITION BY true_label, pred_label) AS votes
    FROM (SELECT * FROM image_predictions WHERE true_label <> pred_label
          QUALIFY row_number() OVER (PARTITION BY true_label ORDER BY image_id) <= 4)
)
SELECT row_number() OVER (ORDER BY recall_score, class_label)::INTEGER AS position,
       class_label, recall_score, support - correct AS error_count,
       coalesce(paths, []) AS example_paths, top_wrong_label
FROM {{classifier_evaluation}}
LEFT JOIN (SELECT true_label AS class_label, list(image_path ORDER BY image_id) AS paths,
                  first(pred_label ORDER BY votes DESC, image_id) AS top_wrong_label
           FROM examples GROUP BY true_label) USING (class_label)
WHERE recall_score < 0.3
QUALIFY position <= 6
