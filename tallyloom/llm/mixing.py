"""Resample corpus sources to target weights, to the exact token where document lengths allow."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.knapsack import fit_budget
from tallyloom.llm.words import split_words
from tallyloom.operators.joins import join_null_safe
from tallyloom.operators.ranking import number_rows, number_rows_per_group
from tallyloom.sources.literals import create_small_table
from tallyloom.sources.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_QUOTA_SCHEMA = """
    source string, size bigint, source_size bigint, target double, passes bigint, quota bigint"""


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The total budget, ``share`` times the corpus size, is split across sources by ``weights``:
    either a mapping (unlisted sources get weight 0) or a sequence assigned round-robin to the
    sources in code point order, nulls last. Each target is capped at ``max_repeats`` times the
    source size, and any excess is redistributed to the other sources. ``size`` is the document
    size expression and defaults to the word count.

    Each source is repeated in full as many times as fits its target. To fill the remainder,
    documents are counted by exact size, a bounded knapsack finds the count per size that comes
    closest to the budget, and that many documents are sampled using a seeded hash.

    The result has one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``,
    ``taken`` (size times copies), ``copies`` and ``source``. Other input columns are ignored.
    Null is treated as a separate source. Null text has size 0, and documents of size 0 get no
    copies. Duplicate rows and rows with null ids count as separate documents. The result is
    deterministic regardless of input partitioning. Empty input produces an empty result.
    """
    size_expr = F.size(split_words("text")) if size is None else size
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            F.greatest(size_expr, F.lit(0)).cast("bigint").alias("size"),
        )
    )
    counts = materialize(
        doc_sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
    )
    sources = counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size")
    )
    targets = compute_source_targets(
        _with_weights(sources, weights), share, max_repeats
    )
    quotas = (
        join_null_safe(counts, targets, ["source"])
        .groupBy("source")
        .applyInArrow(_compute_source_quotas, _QUOTA_SCHEMA)
    )

    sample_order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    ranked = number_rows_per_group(doc_sizes, ["source", "size"], sample_order, "place")
    copies = F.col("passes") + (F.col("place") <= F.col("quota")).cast("bigint")
    return join_null_safe(ranked, quotas, ["source", "size"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`, preserving all columns.

    Rows with the same id, source and text are interchangeable: one is used for all their copies.
    """
    doc_key = F.struct("doc_id", F.xxhash64("source", "text").alias("content"))
    keyed_docs = docs.select(doc_key.alias("doc_id"), "source", "text")
    copy_counts = (
        plan_mix(keyed_docs, weights, share, max_repeats, seed=seed)
        .groupBy(F.col("doc_id").alias("identity"))
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("n_rows"))
        .filter(F.col("copies") > 0)
    )
    copy_counts = materialize(copy_counts)
    rows = docs.select(doc_key.alias("identity"), F.struct("*").alias("row"))
    selected = rows.join(copy_counts.filter(F.col("n_rows") == 1), "identity")
    duplicates = copy_counts.filter(F.col("n_rows") > 1)
    if not duplicates.isEmpty():
        selected = selected.union(
            rows.join(duplicates, "identity").dropDuplicates(["identity"])
        )
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target``, given its ``source_size`` and ``weight``.

    Each iteration redistributes the remaining budget across the uncapped sources, until no
    additional source reaches its cap.
    """
    sources = materialize(sources)
    cap = (max_repeats * F.col("source_size")).cast("double")
    scale, n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * scale > cap
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.zeroifnull(F.sum("source_size")).alias("size"),
            F.zeroifnull(F.sum(F.when(is_capped, cap))).alias("given"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if not totals.open_weight or totals.n_full == n_capped:
            return sources.withColumn("target", F.least(F.col("weight") * scale, cap))
        n_capped = totals.n_full
        scale = max(scale, (share * totals.size - totals.given) / totals.open_weight)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below zero")
    if isinstance(weights, Mapping):
        entries = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_small_table(
            sources.sparkSession, entries, "source string, weight double"
        )
        return join_null_safe(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    weight_index = ((F.col("position") - 1) % len(values)).cast("int")
    weight = F.lit([float(value) for value in values])[weight_index]
    numbered = number_rows(sources, [F.asc_nulls_last("source")])
    return numbered.withColumn("weight", weight).drop("position")


def _compute_source_quotas(counts: pa.Table) -> pa.Table:
    """Compute the number of full passes and the extra document quota for each size in a source."""
    counts = counts.sort_by("size")
    sizes = counts["size"].to_numpy()
    available = counts["n"].to_numpy()
    source_size = counts["source_size"][0].as_py()
    target = counts["target"][0].as_py()
    passes, budget = divmod(round(target), source_size or 1)
    return (
        counts.select(["source", "size", "source_size", "target"])
        .append_column("passes", pa.array(np.where(sizes > 0, passes, 0)))
        .append_column("quota", pa.array(fit_budget(sizes, available, budget)))
    )
