"""Evaluate a classifier from its predictions.

A single pass aggregates the predictions to one row per (true, predicted) class pair. Most
metrics are derived from that table, whose size depends only on the number of classes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.arrays import array_mode
from tallyloom.functions.numeric import percent, safe_divide, round_stable
from tallyloom.functions.text import null_to_empty, zero_pad
from tallyloom.ml.metrics import roc_curve
from tallyloom.operators.ranking import collect_list_ordered, top_n, top_n_per_group
from tallyloom.sources.literals import create_single_column_table
from tallyloom.sources.workspace import materialize

NUM_CLASSES = 102
HIGH_RECALL = 0.9
FAIR_RECALL = 0.5
LOW_RECALL = 0.3
SCORE_DECIMALS = 4


def is_correct() -> Column:
    """Return whether the predicted label matches the true label."""
    return F.col("true_label") == F.col("pred_label")


def class_folder(label_col: str) -> Column:
    """Return a class's folder name: its label plus one, zero-padded to three digits."""
    return zero_pad(F.col(label_col).cast("bigint") + 1, 3)


def count_class_pairs(predictions: DataFrame) -> DataFrame:
    """Return the image count and minimum image id per (true, predicted) class pair."""
    return predictions.groupBy("true_label", "pred_label").agg(
        F.count("*").alias("n"), F.min("image_id").alias("image_id")
    )


def resolve_class_names(predictions: DataFrame) -> DataFrame:
    """Map each label to its lexicographically smallest true or predicted class name."""
    distinct_pairs = predictions.select(
        "true_label", "true_name", "pred_label", "pred_name"
    ).distinct()
    label_names = distinct_pairs.select(
        F.stack(F.lit(2), *distinct_pairs.columns)
    ).toDF("class_label", "name")
    return label_names.groupBy("class_label").agg(F.min("name").alias("class_name"))


def build_confusion_matrix(pair_counts: DataFrame) -> DataFrame:
    """Build the confusion matrix in long format, with error totals and ranks per class."""
    class_window = Window.partitionBy("true_label")
    errors = F.sum(F.when(is_correct(), 0).otherwise(F.col("n"))).over(class_window)
    rank = F.row_number().over(
        class_window.orderBy(is_correct(), F.desc("n"), "pred_label")
    )
    return pair_counts.select(
        "true_label",
        "pred_label",
        "n",
        errors.alias("class_errors"),
        F.when(~is_correct(), rank).alias("error_rank"),
    )


def find_most_confused_pairs(
    pair_counts: DataFrame, predictions: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` most confused class pairs, with example images.

    The examples are a misclassified image and a correctly classified image of the predicted class.
    Their paths (at most ``2 n``) are joined by id afterwards, to avoid carrying every path
    through the aggregation.
    """
    correct_image_id = F.min(F.when(is_correct(), F.col("image_id"))).over(
        Window.partitionBy("pred_label")
    )
    misclassified = pair_counts.withColumn("genuine_id", correct_image_id).filter(
        ~is_correct()
    )
    top_pairs = top_n(misclassified, n, [F.desc("n"), "true_label", "pred_label"])
    pair_cols = ["position", "true_label", "pred_label", "n"]
    example_ids = F.posexplode(F.array("image_id", "genuine_id")).alias(
        "side", "image_id"
    )
    paths = predictions.select("image_id", "image_path")

    def get_example_path(side: int) -> Column:
        return null_to_empty(F.min(F.when(F.col("side") == side, F.col("image_path"))))

    examples = paths.join(
        F.broadcast(top_pairs.select(*pair_cols, example_ids)), "image_id"
    ).groupBy(*pair_cols)
    return examples.agg(
        get_example_path(0).alias("example_true_path"),
        get_example_path(1).alias("example_pred_path"),
    )


def compute_class_metrics(
    pair_counts: DataFrame, class_names: DataFrame, class_count: int = NUM_CLASSES
) -> DataFrame:
    """Compute counts, recall, precision and F1 per class, including classes with no samples."""
    counts = _count_per_class(pair_counts, class_count).join(
        class_names, "class_label", "left"
    )
    return counts.select(
        "class_label",
        class_folder("class_label").alias("folder"),
        "class_name",
        "support",
        "predicted",
        "correct",
        *[
            F.round(score, SCORE_DECIMALS).alias(f"{name}_score")
            for name, score in _metric_columns().items()
        ],
    )


def compute_overall_metrics(
    pair_counts: DataFrame, class_count: int = NUM_CLASSES
) -> DataFrame:
    """Return a summary row with accuracy, macro averages, and the best and worst classes."""
    recall = _metric_columns()["recall"]
    rounded_recall = F.round(recall, SCORE_DECIMALS)
    perfect_classes = F.collect_list(F.when(rounded_recall == 1, F.col("class_label")))
    class_summary = _count_per_class(pair_counts, class_count).agg(
        *[
            round_stable(F.avg(score) * 100, 2).alias(f"avg_{name}_pct")
            for name, score in _metric_columns().items()
        ],
        F.count_if(recall >= HIGH_RECALL).alias("recall_ge90"),
        F.count_if(recall >= FAIR_RECALL).alias("recall_ge50"),
        F.count_if(recall < LOW_RECALL).alias("recall_lt30"),
        F.sort_array(perfect_classes).alias("perfect_classes"),
        F.min_by("class_label", F.struct(rounded_recall, "class_label")).alias(
            "worst_class"
        ),
        F.min(rounded_recall).alias("worst_recall"),
    )
    totals = F.struct(
        F.zeroifnull(F.sum("n")).alias("samples"),
        F.zeroifnull(F.sum(F.when(is_correct(), F.col("n")))).alias("correct"),
    )
    accuracy = F.zeroifnull(percent("totals.correct", "totals.samples", 2)).alias(
        "accuracy_pct"
    )
    with_totals = class_summary.withColumn("totals", pair_counts.agg(totals).scalar())
    return with_totals.select("totals.*", accuracy, *class_summary.columns)


def find_lowest_recall_classes(
    predictions: DataFrame,
    class_count: int = NUM_CLASSES,
    n: int = 6,
    max_examples: int = 4,
) -> DataFrame:
    """Return up to ``n`` classes with the lowest recall below ``LOW_RECALL``.

    Each row includes the first misclassified images and their most frequent predicted label.
    """
    metrics = _count_per_class(count_class_pairs(predictions), class_count).select(
        "class_label",
        F.round(_metric_columns()["recall"], SCORE_DECIMALS).alias("recall_score"),
        (F.col("support") - F.col("correct")).alias("error_count"),
    )
    low_recall = metrics.filter(F.col("recall_score") < LOW_RECALL)
    worst_classes = materialize(top_n(low_recall, n, ["recall_score", "class_label"]))
    misclassified = predictions.filter(~is_correct()).withColumnRenamed(
        "true_label", "class_label"
    )
    # Safe to broadcast: at most n rows.
    worst_class_errors = misclassified.join(
        F.broadcast(worst_classes), "class_label", "left_semi"
    )
    examples = (
        top_n_per_group(worst_class_errors, ["class_label"], max_examples, ["image_id"])
        .groupBy("class_label")
        .agg(
            collect_list_ordered(
                F.struct("image_path", "pred_label"), "position"
            ).alias("shown")
        )
    )
    return worst_classes.join(examples, "class_label", "left").select(
        "position",
        *metrics.columns,
        F.coalesce("shown.image_path", F.array()).alias("example_paths"),
        array_mode("shown.pred_label").alias("top_wrong_label"),
    )


def compute_confidence_roc(predictions: DataFrame) -> DataFrame:
    """Compute the ROC curve and AUC for confidence as a predictor of correctness."""
    curve = roc_curve(predictions, "confidence", is_correct())
    return curve.withColumn("auc", curve.agg(F.sum("area")).scalar()).drop("area")


def _count_per_class(pair_counts: DataFrame, class_count: int) -> DataFrame:
    """Aggregate counts per class; each pair contributes to its true and its predicted class."""
    as_true = F.col("as_true")
    label = F.when(as_true, F.col("true_label")).otherwise(F.col("pred_label"))
    counts = (
        pair_counts.withColumn("as_true", F.explode(F.lit([True, False])))
        .groupBy(label.alias("class_label"))
        .agg(
            F.sum(F.when(as_true, F.col("n"))).alias("support"),
            F.sum(F.when(~as_true, F.col("n"))).alias("predicted"),
            F.sum(F.when(as_true & is_correct(), F.col("n"))).alias("correct"),
        )
    )
    labels = create_single_column_table(
        pair_counts.sparkSession, range(class_count), "class_label int"
    )
    return labels.join(counts, "class_label", "left").fillna(0)


def _metric_columns() -> dict[str, Column]:
    f1_denominator = F.col("support") + F.col("predicted")
    return {
        "recall": F.zeroifnull(safe_divide("correct", "support")),
        "precision": F.zeroifnull(safe_divide("correct", "predicted")),
        "f1": F.zeroifnull(safe_divide(F.col("correct") * 2, f1_denominator)),
    }
