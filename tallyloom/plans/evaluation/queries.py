"""Query entry points for classifier evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.evaluation import classes, experiments
from tallyloom.sources.tables import read_table


def classifier_summary(
    spark: SparkSession, data_dir: str, *, class_count: int = classes.NUM_CLASSES
) -> DataFrame:
    """Return a summary row with accuracy, macro averages, and the best and worst classes."""
    return classes.compute_overall_metrics(_pairs(spark, data_dir), class_count)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per (true, predicted) class pair and rank each class's errors."""
    return classes.build_confusion_matrix(_pairs(spark, data_dir))


def top_confusions(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the most confused class pairs, with an example image for each class."""
    predictions = read_table(spark, data_dir, "image_predictions")
    return classes.find_most_confused_pairs(
        classes.count_class_pairs(predictions), predictions, n
    )


def low_recall_classes(
    spark: SparkSession, data_dir: str, *, class_count: int = classes.NUM_CLASSES
) -> DataFrame:
    """Return up to six lowest-recall classes, with example errors and their top predicted label."""
    return classes.find_lowest_recall_classes(
        read_table(spark, data_dir, "image_predictions"), class_count
    )


def confidence_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for confidence as a predictor of correctness."""
    return classes.compute_confidence_roc(
        read_table(spark, data_dir, "image_predictions")
    )


def top_classes_from_scores(
    spark: SparkSession, data_dir: str, *, n: int = 5
) -> DataFrame:
    """Return the top ``n`` classes of each raw score vector, with their probabilities."""
    vectors = read_table(spark, data_dir, "embeddings")
    return experiments.get_top_classes(vectors, "vec_id", "embedding", n)


def training_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best epoch of each run in the training history table."""
    return experiments.get_best_epochs(
        read_table(spark, data_dir, "training_histories")
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return classes.count_class_pairs(read_table(spark, data_dir, "image_predictions"))
