SELECT row_number() OVER (ORDER BY n DESC, true_label, pred_label)::INTEGER AS position, *,
       (SELECT coalesce(arg_min(image_path, image_id), '') FROM image_predictions p
        WHERE p.true_label = pairs.pred_label AND p.pred_label = pairs.pred_label)
           AS example_pred_path
FROM (SELECT true_label, pred_label, count(*) AS n, arg_min(image_path, image_id) AS example_true_path
      FROM image_predictions WHERE true_label <> pred_label GROUP BY ALL) pairs
QUALIFY position <= 10
