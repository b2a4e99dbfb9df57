"""Collaborative filtering of subject ratings."""

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.concurrency import run_concurrently
from tallyloom.functions.arrays import dot_product
from tallyloom.functions.numeric import clip, is_finite
from tallyloom.ml.training import (
    SEED,
    repartition_deterministically,
    choose_num_partitions,
)
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.neighbours import nearest_neighbours
from tallyloom.operators.ranking import number_rows
from tallyloom.sources.workspace import JobFolder

RATING_RANGE = (1, 5)
# Shrinks each bias towards zero, as if there were this many extra ratings with a zero residual.
BIAS_DAMPING = 3
ALS_RANK = 4
ALS_REG_PARAM = 0.2
ALS_MAX_ITER = 8
# ALS uses single precision, so additional decimal places would be noise.
DECIMAL_PLACES = 6


@dataclass(frozen=True)
class RatingModel:
    """Predicts a rating as global mean + user bias + subject bias + latent factor dot product.

    Most users rate few subjects, so the biases carry most of the signal. ALS has no bias terms,
    so it is fitted on the residuals after the biases are removed.
    """

    mean: float
    users: DataFrame
    subjects: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, folder: JobFolder) -> "RatingModel":
        """Fit the model on the finite ratings and store its user and subject tables in ``folder``."""
        ratings = ratings.filter(is_finite(F.col("rating").cast("float")))
        num_ratings, mean = ratings.agg(F.count("*"), F.avg("rating")).first()
        if not num_ratings:
            raise ValueError("There are no ratings to learn from")
        residuals = ratings.select(
            "user_id", "subject_id", (F.col("rating") - mean).alias("residual")
        )
        subjects, residuals = _remove_bias(residuals, "subject", folder)
        users, residuals = _remove_bias(residuals, "user", folder)

        num_blocks = choose_num_partitions(num_ratings)
        index_cols = ["user_index", "subject_index"]
        als_model = ALS(
            rank=ALS_RANK,
            regParam=ALS_REG_PARAM,
            maxIter=ALS_MAX_ITER,
            numUserBlocks=num_blocks,
            numItemBlocks=num_blocks,
            userCol="user_index",
            itemCol="subject_index",
            ratingCol="residual",
            seed=SEED,
        ).fit(
            repartition_deterministically(
                residuals.select(*index_cols, "residual"), index_cols, num_ratings
            )
        )
        users, subjects = run_concurrently(
            folder.spark,
            lambda: _store_latent_factors(users, als_model.userFactors, "user", folder),
            lambda: _store_latent_factors(
                subjects, als_model.itemFactors, "subject", folder
            ),
        )
        return cls(mean, users, subjects)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted``, falling back to the global mean for an unknown user or subject."""
        with_user = lookup_join(pairs, self.users, "user_id", "left")
        with_factors = lookup_join(with_user, self.subjects, "subject_id", "left")
        interaction = dot_product("user_taste", "subject_taste")
        offset = F.col("user_bias") + F.col("subject_bias") + interaction
        prediction = F.coalesce(
            F.round(self.mean + offset, DECIMAL_PLACES), F.lit(self.mean)
        )
        return with_factors.select(
            *pairs.columns, clip(prediction, *RATING_RANGE).alias("predicted")
        )

    def best_unrated(self, ratings: DataFrame, n: int) -> DataFrame:
        """Return the top ``n`` subjects by predicted rating for each user in ``ratings``.

        Subjects the user already has a row for are excluded. Padding all subject vectors to the
        same norm reduces maximum inner product search to nearest neighbour search (Bachrach et
        al., RecSys 2014). Cold-start users get the subjects with the highest bias.
        """
        vector = F.array_append("subject_taste", F.col("subject_bias"))
        subject_vectors = self.subjects.withColumn("vector", vector)
        squared_norm = dot_product("vector", "vector")
        padding = F.sqrt(
            subject_vectors.agg(F.max(squared_norm)).scalar() - squared_norm
        )
        points = subject_vectors.select(
            F.col("subject_id").alias("point_id"),
            F.array_append("vector", padding).alias("vector"),
            F.col("subject_id").alias("tag"),
            F.lit(0.0).alias("value"),
        )
        user_factors = F.coalesce("user_taste", F.array_repeat(F.lit(0.0), ALS_RANK))
        queries = (
            ratings.groupBy("user_id")
            .agg(F.collect_set("subject_id").alias("barred"))
            .join(self.users, "user_id", "left")
            .select(
                F.col("user_id").alias("query_id"),
                F.concat(user_factors, F.lit([1.0, 0.0])).alias("vector"),
                "barred",
            )
        )
        neighbours = nearest_neighbours(queries, points, n).select(
            "query_id", "position", "point_id"
        )
        return self.predict(neighbours.toDF("user_id", "position", "subject_id"))


def _remove_bias(
    residuals: DataFrame, entity: str, folder: JobFolder
) -> tuple[DataFrame, DataFrame]:
    """Return the bias and dense index of each user or subject, and the residuals minus that bias."""
    key, bias_col = f"{entity}_id", f"{entity}_bias"
    biases = residuals.groupBy(key).agg(
        (F.sum("residual") / (F.count("*") + BIAS_DAMPING)).alias(bias_col)
    )
    # ALS only supports 32-bit ids.
    biases = folder.store(
        f"{entity}_biases", number_rows(biases, [key], f"{entity}_index")
    )
    return biases, lookup_join(residuals, biases, key).withColumn(
        "residual", F.col("residual") - F.col(bias_col)
    )


def _store_latent_factors(
    biases: DataFrame, factors: DataFrame, entity: str, folder: JobFolder
) -> DataFrame:
    index_col = f"{entity}_index"
    latent_factors = factors.select(
        F.col("id").alias(index_col),
        F.col("features").cast("array<double>").alias(f"{entity}_taste"),
    )
    return folder.store(
        f"{entity}_model", biases.join(latent_factors, index_col).drop(index_col)
    )
