"""Transformations for classifier experiments: manifests, training histories and raw scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.arrays import array_top_n, evaluate_once
from tallyloom.functions.labels import custom_sort_key
from tallyloom.functions.numeric import is_finite
from tallyloom.plans.evaluation.classes import class_folder

SPLITS = ("train", "val", "test")


def get_top_classes(df: DataFrame, key: str, scores_col: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` classes of each raw score vector, with their softmax probabilities.

    Vectors that are empty or contain a null or non-finite score are dropped. The maximum score is
    subtracted before exponentiating to prevent overflow.
    """
    max_score = F.get("best", 0)["score"]
    exp_sum = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    return (
        df.select(key, F.col(scores_col).cast("array<double>").alias("scores"))
        .filter(F.forall("scores", is_finite))
        .withColumn("best", evaluate_once(array_top_n("scores", n)))
        .select(key, "best", max_score.alias("peak"), exp_sum.alias("total"))
        .select(key, "peak", "total", F.posexplode("best").alias("place", "entry"))
        .select(
            key,
            (F.col("place") + 1).alias("position"),
            F.col("entry.index").alias("class_index"),
            (F.exp(F.col("entry.score") - F.col("peak")) / F.col("total")).alias(
                "probability"
            ),
        )
    )


def build_split_manifest(images: DataFrame, id_lists: DataFrame) -> DataFrame:
    """Map each listed image to its target path: ``<split>/<class folder>/<file name>``.

    ``id_lists`` has columns ``image_id`` and ``split``. If an image is listed in several splits,
    test takes precedence over val, and val over train.
    """
    max_split_index = F.max(custom_sort_key("split", SPLITS))
    assignments = (
        id_lists.filter(F.col("split").isin(*SPLITS))
        .groupBy("image_id")
        .agg(F.lit(list(SPLITS))[max_split_index].alias("split"))
    )
    file_name = F.substring_index("image_path", "/", -1)
    target_path = F.concat_ws("/", "split", class_folder("true_label"), file_name)
    return images.join(assignments, "image_id").select(
        "image_id", "split", target_path.alias("target_path")
    )


def get_best_epochs(histories: DataFrame) -> DataFrame:
    """Return each run's best epoch and its best and final validation scores.

    ``histories`` has columns ``run_id``, ``epoch`` and ``score``.
    """
    return histories.groupBy("run_id").agg(
        F.count("*").alias("epochs"),
        F.max_by("epoch", F.struct("score", -F.col("epoch"))).alias("best_epoch"),
        F.max("score").alias("best_score"),
        F.max_by("score", "epoch").alias("final_score"),
    )
