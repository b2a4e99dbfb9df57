"""Classifier jobs that write their results to storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.concurrency import map_concurrently
from tallyloom.plans.evaluation import classes, experiments
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.files import JSON_WITH_NULLS, read_csv_by_name, write_partitioned
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import JobFolder, materialize


def classifier_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    class_count: int = classes.NUM_CLASSES,
) -> DataFrame:
    """Write per-class metrics, summary, confusions and flagged predictions as JSON."""
    predictions = read_table(spark, data_dir, "image_predictions")
    folder = JobFolder(spark, "classifier_evaluation", output_dir)
    pair_counts = materialize(classes.count_class_pairs(predictions))
    class_names = classes.resolve_class_names(predictions)
    outputs = {
        "per_class_metrics": classes.compute_class_metrics(
            pair_counts, class_names, class_count
        ),
        "classifier_summary": classes.compute_overall_metrics(pair_counts, class_count),
        "confusion_matrix": classes.build_confusion_matrix(pair_counts),
        "top_confusions": classes.find_most_confused_pairs(pair_counts, predictions),
        "predictions": predictions.withColumn("correct", classes.is_correct()),
    }
    map_concurrently(
        spark,
        lambda name: JSON_WITH_NULLS.write(outputs[name], folder.path(name)),
        outputs,
    )
    metrics_key = "per_class_metrics"
    return JSON_WITH_NULLS.read(
        spark, folder.path(metrics_key), outputs[metrics_key].schema
    )


def write_split_manifest(
    images: DataFrame, id_lists: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the manifest, partitioned by split and class. Image files are not modified."""
    folder = JobFolder(images.sparkSession, "image_split_manifest", output_dir)
    manifest = materialize(experiments.build_split_manifest(images, id_lists))
    with_folder = manifest.withColumn(
        "folder", F.split_part("target_path", F.lit("/"), F.lit(2))
    )
    # Range partitioning keeps a small class in one file and spreads a large one across tasks.
    num_partitions = get_shuffle_partitions(folder.spark)
    repartitioned = with_folder.repartitionByRange(
        num_partitions, "split", "folder", "image_id"
    )
    write_partitioned(
        repartitioned, folder.path("manifest"), ["split", "folder"], JSON_WITH_NULLS
    )
    return manifest


def image_split_manifest(
    spark: SparkSession, data_dir: str, *, id_lists: str, output_dir: str | None = None
) -> DataFrame:
    """Assign images to split and class folders using a CSV file of ``image_id`` and ``split``."""
    assignments = read_csv_by_name(
        spark, id_lists, StructType.fromDDL("image_id bigint, split string")
    )
    images = read_table(spark, data_dir, "image_predictions")
    return write_split_manifest(images, assignments, output_dir)
