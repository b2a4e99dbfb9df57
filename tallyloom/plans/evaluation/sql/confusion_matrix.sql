SELECT true_label, pred_label, count(*) AS n,
       (sum(count(*) FILTER (true_label <> pred_label)) OVER (PARTITION BY true_label))::BIGINT
           AS class_errors,
       if(true_label = pred_label, NULL, row_number() OVER (
           PARTITION BY true_label, true_label = pred_label ORDER BY count(*) DESC, pred_label
       ))::INTEGER AS error_rank
FROM image_predictions
GROUP BY true_label, pred_label
