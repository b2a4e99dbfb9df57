"""Score newly scraped adverts with the saved pay, city and demand models."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.concurrency import map_concurrently
from tallyloom.functions.text import default_if_empty
from tallyloom.operators.joins import lookup_join
from tallyloom.plans.listings import card_lines, cards, models
from tallyloom.plans.listings.vocabulary import UNKNOWN
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import JobFolder, materialize

log = logging.getLogger(__name__)

FEATURES = ("city", "education", "work_year", "com_type", "com_size")


@dataclass(frozen=True)
class Scorer:
    """A model's training job, prediction function, and the alias and type of each output column."""

    train: Callable[..., DataFrame]
    predict: Callable[[DataFrame, str], DataFrame]
    outputs: Mapping[str, tuple[str, str]]

    @property
    def name(self) -> str:
        """The training job's name, which is also the model's folder name."""
        return self.train.__name__


def _pay_outputs(prefix: str) -> dict[str, tuple[str, str]]:
    return {
        "predicted": (f"{prefix}_pay", "double"),
        "range_low": (f"{prefix}_low", "int"),
        "range_high": (f"{prefix}_high", "int"),
    }


PAY_SCORERS = (
    Scorer(models.pay_linear_model, models.predict_pay, _pay_outputs("linear")),
    Scorer(models.pay_forest_model, models.predict_pay, _pay_outputs("forest")),
)
SCORERS = (
    Scorer(
        models.city_classifier,
        models.predict_city,
        {
            "predicted_city": ("predicted_city", "string"),
            "top3": ("top3", "array<struct<city string, pct double>>"),
        },
    ),
    *PAY_SCORERS,
    Scorer(
        models.hiring_intensity_model,
        models.predict_demand,
        {
            "predicted": ("demand", "double"),
            "score": ("demand_score", "double"),
            "demand_level": ("demand_level", "string"),
        },
    ),
)


def advert_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the top cities, two pay estimates and hiring demand for every scraped card.

    ``model_dir`` is the output folder of the four model jobs, or of an earlier run of this one.
    If omitted, the models are first trained on the listings and saved. If a model can't be
    loaded, the failure is reported and its output columns are null.
    """
    adverts = materialize(
        extract_card_features(read_table(spark, data_dir, "job_cards"))
    )
    folder = JobFolder(spark, "advert_model_scoring", output_dir)
    models_folder = JobFolder(spark, folder.job, model_dir or folder.root)
    # There are few distinct feature combinations, so deduplicate and score each one once.
    combinations = materialize(adverts.select(*FEATURES).distinct())
    join_key = F.struct(*FEATURES).alias("combination")
    failures = {}

    def run_scorer(scorer: Scorer) -> DataFrame:
        try:
            if model_dir is None:
                scorer.train(spark, data_dir, output_dir=models_folder.root)
            predicted = scorer.predict(combinations, models_folder.path(scorer.name))
        except Exception as error:
            log.exception("%s: model %s is not available", folder.job, scorer.name)
            failures[scorer.name] = str(error)
            predicted = combinations.withColumns(
                dict.fromkeys(scorer.outputs, F.lit(None))
            )
        output_columns = [
            F.col(source).cast(dtype).alias(target)
            for source, (target, dtype) in scorer.outputs.items()
        ]
        return materialize(predicted.select(join_key, *output_columns))

    scores, *remaining_scores = map_concurrently(spark, run_scorer, SCORERS)
    for model_scores in remaining_scores:
        scores = scores.join(model_scores, "combination")
    pay_models = [scorer.name for scorer in PAY_SCORERS if scorer.name not in failures]
    test_metrics = {
        name: models.load_test_metrics(models_folder.child(name)) for name in pay_models
    }
    folder.report(pay_test_figures=test_metrics, failed=failures)
    scores = folder.store("combination_scores", scores)
    scored = lookup_join(adverts.select("*", join_key), scores, "combination").drop(
        "combination"
    )
    return folder.store("scored_adverts", scored)


def extract_card_features(job_cards: DataFrame) -> DataFrame:
    """Extract the five categorical features from a card's lines if complete, else its fields."""
    has_lines = F.coalesce(card_lines.is_complete(), F.lit(False))
    labelled = card_lines.with_standard_labels(card_lines.with_line_roles(job_cards))
    from_lines = card_lines.with_industry_label(labelled)
    from_fields = cards.with_extracted_fields(job_cards.filter(~has_lines))
    features = [default_if_empty(name, UNKNOWN).alias(name) for name in FEATURES]
    return from_lines.select("card_id", *features).union(
        from_fields.select("card_id", *features)
    )
