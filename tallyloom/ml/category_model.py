"""Models trained on label-encoded categorical features."""

import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.concurrency import map_concurrently
from tallyloom.ml.encoding import CodeTables
from tallyloom.ml.fitted import Fitted
from tallyloom.ml.store import ModelStore
from tallyloom.ml.training import Examples, with_features
from tallyloom.operators.joins import lookup_join
from tallyloom.sources.workspace import materialize


@dataclass(frozen=True)
class CategoryModel:
    """A fitted model, its label encodings and metadata (``details``) to interpret its output."""

    codes: CodeTables
    fitted: Fitted
    details: Mapping[str, object]

    @classmethod
    def load(cls, store: ModelStore) -> "CategoryModel":
        """Load the current model version from the store."""
        version = store.current()
        return cls(
            CodeTables.load(version),
            Fitted.load(version),
            version.load_json("details.json"),
        )

    def save(self, store: ModelStore) -> None:
        """Save the model to the draft version that holds its code tables, then publish it."""
        draft = self.codes.folder
        self.fitted.save(draft)
        draft.store_json("details.json", self.details)
        store.publish(draft)

    def predict(self, df: DataFrame) -> DataFrame:
        """Apply the encodings fitted during training and add the prediction columns."""
        return self.fitted.predict(
            with_features(self.codes.encode(df), self.codes.columns)
        )

    def by_field(self, weights: np.ndarray) -> dict[str, float]:
        """Map fields to feature importances or coefficients, by descending absolute value."""
        field_weights = zip(self.codes.fields, weights.tolist())
        return dict(sorted(field_weights, key=lambda pair: -abs(pair[1])))


def predict_per_combination(
    model: Fitted, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Score encoded rows with an expensive model, predicting once per distinct code combination."""
    key = F.concat_ws(",", *columns).alias("_codes")
    distinct_df = with_features(df.select(*columns).distinct(), columns)
    scored_df = materialize(
        model.predict(distinct_df.select(key, "features")).drop("features")
    )
    return lookup_join(df.select("*", key), scored_df, "_codes").drop("_codes")


def cross_validate(
    estimator: Estimator, examples: Examples, metric: Column
) -> float | None:
    """Return the mean of a metric across cross-validation folds, ignoring null scores."""

    def evaluate_fold(fold: int) -> float | None:
        model = Fitted.fit(estimator, examples.training(fold))
        return model.predict(examples.held_out(fold)).agg(metric).first()[0]

    scores = map_concurrently(examples.rows.sparkSession, evaluate_fold, examples.folds)
    valid_scores = [score for score in scores if score is not None]
    return statistics.fmean(valid_scores) if valid_scores else None
