"""Jobs that train, evaluate and save the pay, city and hiring demand models."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.concurrency import run_concurrently
from tallyloom.functions.arrays import array_top_n
from tallyloom.functions.numeric import clip
from tallyloom.ml.category_model import (
    CategoryModel,
    cross_validate,
    predict_per_combination,
)
from tallyloom.ml.encoding import CodeTables
from tallyloom.ml.fitted import Fitted
from tallyloom.ml.metrics import measure, regression_metrics
from tallyloom.ml.store import ModelStore
from tallyloom.ml.training import (
    MIN_FOREST_PARTITION_ROWS,
    SEED,
    TEST_SET,
    Examples,
    with_features,
)
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ranking import number_rows
from tallyloom.operators.sampling import split_rows
from tallyloom.plans.listings.pay import midpoint_pay
from tallyloom.plans.listings.reports import (
    DEMAND_DIMENSIONS,
    count_jobs,
    with_demand_score,
)
from tallyloom.plans.listings.table import read_current_listings
from tallyloom.plans.listings.vocabulary import CATEGORY_FIELDS, UNKNOWN
from tallyloom.sources.workspace import JobFolder, materialize

TEST_FRACTION = 0.25
PAY_MARGIN = 5
CITY_FEATURES = ("com_type", "com_size", "work_year", "education")
TOP_N_CITIES = 3
# Use enough bins for trees to split between any two codes of a typical categorical feature.
_TREE_PARAMS = {"maxBins": 128, "seed": SEED}


def pay_linear_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save a linear pay model, and predict a pay range for each listing."""
    listings, store = _prepare_training(spark, "pay_linear_model", data_dir, output_dir)
    codes, split_df = _prepare_pay_dataset(listings, store)
    examples = Examples.pooled(split_df, codes.columns)
    model, five_fold_r2 = run_concurrently(
        spark,
        lambda: _train_and_save(
            _build_linear_regression(), codes, examples, store, _error_metrics()
        ),
        lambda: cross_validate(
            _build_linear_regression(), examples, _error_metrics()["r2"]
        ),
    )
    store.folder.report(
        test=model.details["test"],
        five_fold_r2=five_fold_r2,
        intercept=model.fitted.model.intercept,
        coefficients=model.by_field(model.fitted.model.coefficients.toArray()),
    )
    return _with_pay_range(
        model.fitted.predict(examples.rows), "listing_id", "pay", "split"
    )


def pay_forest_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict pay with a random forest, and compare it with the linear baseline."""
    listings, store = _prepare_training(spark, "pay_forest_model", data_dir, output_dir)
    codes, split_df = _prepare_pay_dataset(listings, store)
    features_df = with_features(split_df, codes.columns)
    examples = Examples.of(features_df, ["listing_id"], MIN_FOREST_PARTITION_ROWS)

    def evaluate_linear_baseline() -> dict:
        train_df = Examples.pooled(split_df, codes.columns).training(TEST_SET)
        return _evaluate_on_test_set(
            Fitted.fit(_build_linear_regression(), train_df), examples, _error_metrics()
        )

    forest, linear_metrics = run_concurrently(
        spark,
        lambda: Fitted.fit(
            _build_random_forest(trees=200, depth=10), examples.training(TEST_SET)
        ),
        evaluate_linear_baseline,
    )
    predicted = predict_per_combination(
        forest, examples.rows.drop("features"), codes.columns
    )
    test_metrics = (
        measure(predicted.filter(F.col("split") == "test"), _error_metrics())
        .first()
        .asDict()
    )
    model = CategoryModel(codes, forest, {"test": test_metrics})
    model.save(store)
    store.folder.report(
        test=test_metrics,
        linear_test=linear_metrics,
        importances=model.by_field(forest.importances()),
    )
    return _with_pay_range(predicted, "listing_id", "pay", "split")


def city_classifier(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save a decision tree, and predict each listing's top three cities."""
    listings, store = _prepare_training(spark, "city_classifier", data_dir, output_dir)
    listings = listings.filter(F.isnotnull("city")).select(
        "listing_id", "city", *CITY_FEATURES
    )
    draft = store.draft()
    ranked = number_rows(listings.select("city").distinct(), ["city"])
    city_labels = draft.store(
        "cities", ranked.select("city", (F.col("position") - 1).alias("label"))
    )
    labelled = lookup_join(listings, city_labels, "city")
    codes, split_df = _encode_and_split(
        labelled, ["listing_id"], CITY_FEATURES, draft, ["label"]
    )
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(city_labels.count(), 2)}
    }
    features_df = with_features(
        split_df.withMetadata("label", label_metadata), codes.columns
    )
    examples = Examples.of(features_df, ["listing_id"])

    tree = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=3, **_TREE_PARAMS)
    predicted_label = (
        F.array_position("probabilities", F.array_max("probabilities")) - 1
    )
    accuracy = F.avg((predicted_label == F.col("label")).cast("int"))
    model, five_fold_accuracy = run_concurrently(
        spark,
        lambda: _train_and_save(tree, codes, examples, store, {"accuracy": accuracy}),
        lambda: cross_validate(tree, examples, accuracy),
    )
    store.folder.report(
        test=model.details["test"],
        five_fold_accuracy=five_fold_accuracy,
        importances=model.by_field(model.fitted.importances()),
    )
    predicted = model.fitted.predict(examples.rows)
    return _with_top_cities(predicted, city_labels, "listing_id", "city", "split")


def hiring_intensity_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save a random forest, and predict hiring demand, score and level."""
    listings, store = _prepare_training(
        spark, "hiring_intensity_model", data_dir, output_dir
    )
    fields = list(DEMAND_DIMENSIONS)
    counts = materialize(count_jobs(listings))
    min_count, max_count = counts.agg(F.min("job_count"), F.max("job_count")).first()
    labelled = counts.withColumn("label", F.col("job_count"))
    codes, split_df = _encode_and_split(labelled, fields, fields, store.draft())
    examples = Examples.of(with_features(split_df, codes.columns), fields)

    forest = _build_random_forest(trees=150, depth=8)
    model, five_fold_r2 = run_concurrently(
        spark,
        lambda: _train_and_save(
            forest,
            codes,
            examples,
            store,
            _error_metrics(),
            fewest=min_count,
            most=max_count,
        ),
        lambda: cross_validate(forest, examples, _error_metrics()["r2"]),
    )
    store.folder.report(
        test=model.details["test"],
        five_fold_r2=five_fold_r2,
        importances=model.by_field(model.fitted.importances()),
    )
    predicted = model.fitted.predict(examples.rows)
    return _with_demand(predicted, model, *fields, "job_count", "split")


def predict_pay(listings: DataFrame, model_dir: str) -> DataFrame:
    """Add a predicted pay range to new listings using a saved linear or random forest model."""
    return _with_pay_range(
        _load_model(listings, model_dir).predict(listings), *listings.columns
    )


def predict_city(listings: DataFrame, model_dir: str) -> DataFrame:
    """Add the most probable cities to new listings using a saved classifier."""
    model = _load_model(listings, model_dir)
    predicted = model.predict(listings)
    return _with_top_cities(
        predicted, model.codes.folder.load("cities"), *listings.columns
    )


def predict_demand(combinations: DataFrame, model_dir: str) -> DataFrame:
    """Add predicted demand to (city, industry, company size) combinations using a saved model."""
    model = _load_model(combinations, model_dir)
    return _with_demand(model.predict(combinations), model, *combinations.columns)


def load_test_metrics(model_folder: JobFolder) -> dict:
    """Load a saved model's test set metrics."""
    return ModelStore(model_folder).current().load_json("details.json")["test"]


def _prepare_training(
    spark: SparkSession, job: str, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, ModelStore]:
    """Return the input listings and a model store in a subfolder named after the job."""
    folder = JobFolder(spark, job, output_dir)
    return read_current_listings(folder, data_dir), ModelStore(folder.child(job))


def _build_linear_regression() -> Estimator:
    return LinearRegression(solver="normal", tol=1e-12, weightCol="weight")


def _build_random_forest(trees: int, depth: int) -> Estimator:
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=2,
        featureSubsetStrategy="all",
        cacheNodeIds=True,
        **_TREE_PARAMS,
    )


def _error_metrics() -> dict[str, Column]:
    return regression_metrics(F.col("label"), F.col("prediction"))


def _prepare_pay_dataset(
    listings: DataFrame, store: ModelStore
) -> tuple[CodeTables, DataFrame]:
    pay_df = listings.select(
        "listing_id", *CATEGORY_FIELDS, midpoint_pay().alias("pay")
    )
    labelled = pay_df.filter(F.isnotnull("pay")).withColumn("label", F.col("pay"))
    return _encode_and_split(labelled, ["listing_id"], CATEGORY_FIELDS, store.draft())


def _encode_and_split(
    labelled: DataFrame,
    key: Sequence[str],
    fields: Sequence[str],
    draft: JobFolder,
    strata: Sequence[str] = (),
) -> tuple[CodeTables, DataFrame]:
    codes = CodeTables.fit(labelled, fields, UNKNOWN, draft)
    return codes, split_rows(
        codes.encode(labelled), key, TEST_FRACTION, strata=strata, seed=SEED
    )


def _train_and_save(
    estimator: Estimator,
    codes: CodeTables,
    examples: Examples,
    store: ModelStore,
    metrics: dict[str, Column],
    **metadata,
) -> CategoryModel:
    """Fit a model, evaluate ``metrics`` on the test set, and save the model with the results."""
    fitted = Fitted.fit(estimator, examples.training(TEST_SET))
    test_metrics = _evaluate_on_test_set(fitted, examples, metrics)
    model = CategoryModel(codes, fitted, {"test": test_metrics, **metadata})
    model.save(store)
    return model


def _evaluate_on_test_set(
    fitted: Fitted, examples: Examples, metrics: dict[str, Column]
) -> dict:
    return (
        measure(fitted.predict(examples.held_out(TEST_SET)), metrics).first().asDict()
    )


def _load_model(df: DataFrame, model_dir: str) -> CategoryModel:
    return CategoryModel.load(
        ModelStore(JobFolder(df.sparkSession, "prediction", model_dir))
    )


def _with_pay_range(predicted: DataFrame, *kept: str) -> DataFrame:
    pay = F.col("prediction")
    return predicted.select(
        *kept,
        pay.alias("predicted"),
        F.greatest(pay - PAY_MARGIN, F.lit(0)).try_cast("int").alias("range_low"),
        (pay + PAY_MARGIN).try_cast("int").alias("range_high"),
    )


def _with_top_cities(
    predicted: DataFrame, city_labels: DataFrame, *kept: str
) -> DataFrame:
    """Map the most probable class labels to city names using the ``city_labels`` lookup table."""
    top_classes = array_top_n("probabilities", TOP_N_CITIES)
    joined = predicted.select(*kept, top_classes.alias("_top"))
    entries = []
    for rank in range(TOP_N_CITIES):
        entry = F.get("_top", rank)
        city_column = f"_city_{rank}"
        lookup = city_labels.select(
            F.col("label").alias("_label"), F.col("city").alias(city_column)
        )
        joined = lookup_join(
            joined.withColumn("_label", entry["index"]), lookup, "_label", "left"
        )
        city_score = F.struct(
            F.col(city_column).alias("city"), (entry["score"] * 100).alias("pct")
        )
        entries.append(F.when(F.isnotnull(city_column), city_score))
    top3 = F.array_compact(F.array(*entries)).alias("top3")
    return joined.select(*kept, F.col("_city_0").alias("predicted_city"), top3)


def _with_demand(predicted: DataFrame, model: CategoryModel, *kept: str) -> DataFrame:
    min_count, max_count = (float(model.details[bound]) for bound in ("fewest", "most"))
    # On tiny tables, a tree with an empty bootstrap sample predicts 0, below the observed minimum.
    clipped = predicted.select(
        *kept, clip("prediction", min_count, max_count).alias("predicted")
    )
    return with_demand_score(clipped, "predicted", F.lit(min_count), F.lit(max_count))
