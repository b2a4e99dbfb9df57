"""Prepare rows for iterative learners, and validate models on rows they haven't seen."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.workspace import materialize

SEED = 42
FOLDS = (1, 2, 3, 4, 5)
TEST_SET = None

# Learners exchange statistics of a fixed size with every partition in every iteration, so
# partitions below the first size cost more than they gain. The second keeps them in memory.
MIN_PARTITION_ROWS = 25_000
MAX_PARTITION_ROWS = 1_000_000
# A forest works on every row once per tree, so smaller partitions pay.
MIN_FOREST_PARTITION_ROWS = 4_000
# Ensembles that are fitted side by side keep the cores busy between them. More partitions would
# only multiply the tasks and the node statistics that every level of every tree exchanges.
MIN_CONCURRENT_PARTITION_ROWS = 100_000
# Partitions grow beyond their least size only once there are this many.
SMALL_PARTITIONS = 64


def with_features(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the vector ``features`` of the given non-null columns."""
    vector = array_to_vector(F.array(*columns).cast("array<double>"))
    # Declaring the length saves every fit a job to find it out.
    length = {"ml_attr": {"num_attrs": len(columns)}}
    return frame.select("*", vector.alias("features", metadata=length))


def choose_num_partitions(rows: int, min_rows: int = MIN_PARTITION_ROWS) -> int:
    """How many partitions to train ``rows`` rows in, whatever the size of the cluster."""
    worthwhile = min(SMALL_PARTITIONS, rows // min_rows)
    return max(1, worthwhile, math.ceil(rows / MAX_PARTITION_ROWS))


def repartition_deterministically(
    frame: DataFrame, key: Sequence[str], rows: int, min_rows: int = MIN_PARTITION_ROWS
) -> DataFrame:
    """Store a frame of about ``rows`` rows in partitions and an order that ``key`` determines.

    Learners draw random numbers per partition, so this is what makes their results repeatable.
    """
    partitions = choose_num_partitions(rows, min_rows)
    return materialize(frame.repartition(partitions, *key).sortWithinPartitions(*key))


@dataclass(frozen=True)
class Examples:
    """Rows with ``features``, ``label`` and a ``fold``, which is null in the test set.

    Models are judged on ``rows`` and learn from ``points``: the same rows, or fewer that stand
    for them. ``fold_sizes`` counts the points.
    """

    rows: DataFrame
    points: DataFrame
    fold_sizes: dict[int | None, int]

    @classmethod
    def of(
        cls, frame: DataFrame, key: Sequence[str], min_rows: int = MIN_PARTITION_ROWS
    ) -> "Examples":
        """Learn from the rows themselves."""
        sizes = dict(frame.groupBy("fold").count().collect())
        if not sizes.keys() - {TEST_SET}:
            raise ValueError("There are no rows to train on")
        stored = repartition_deterministically(
            frame, key, sum(sizes.values()), min_rows
        )
        return cls(stored, stored, sizes)

    @classmethod
    def pooled(cls, frame: DataFrame, columns: Sequence[str]) -> "Examples":
        """Learn from one point, with a ``weight``, for all rows of a fold with equal ``columns``.

        Category codes have few combinations, so the cost of training stops growing with the
        rows. A point has the mean label, which leaves a least-squares fit as it is.
        """
        key = [*columns, "fold"]
        pool = [F.count("*").alias("weight"), F.avg("label").alias("label")]
        points = materialize(frame.groupBy(*key).agg(*pool))
        pooled = cls.of(with_features(points, columns), key)
        return replace(pooled, rows=with_features(frame, columns))

    @property
    def folds(self) -> list[int]:
        """The folds that have rows, and leave some to train on."""
        return [
            fold
            for fold in FOLDS
            if fold in self.fold_sizes and self.training_size(fold)
        ]

    def held_out(self, fold: int | None) -> DataFrame:
        """The rows of a fold, or those of the ``TEST_SET``."""
        return self.rows.filter(F.col("fold").eqNullSafe(fold))

    def training(self, fold: int | None) -> DataFrame:
        """The points to learn from when ``fold`` is held out; never any of the test set."""
        return self.points.filter(F.isnotnull("fold") & ~F.col("fold").eqNullSafe(fold))

    def training_size(self, fold: int | None) -> int:
        """The number of points that :meth:`training` gives."""
        return sum(
            n for other, n in self.fold_sizes.items() if other not in (fold, TEST_SET)
        )
