"""Cross-validate many logistic regressions in shared passes over the rows.

``LogisticRegression`` reads, scales and caches the rows anew for every fold and setting, and
then passes over them for every step. Here they are cached once, and each pass sums the losses and
gradients of all models. Start, scaling and steps are the same, and so are the models.
"""

import itertools
import operator
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Row

from tallyloom.ml.descent import minimise, run_optimisers_batched
from tallyloom.ml.training import TEST_SET, Examples

# Ship the task functions by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# So many rows stay in a core's cache, and as many factors of at most 2 can't overflow.
_CHUNK_ROWS = 512


class Hyperparameters(NamedTuple):
    """Minimise ``c_value`` times the summed log loss plus half the squared weights."""

    c_value: float
    max_iter: int


def f1_by_fold(
    examples: Examples, settings: Sequence[Hyperparameters], threshold: float
) -> dict[tuple[Hyperparameters, int], float]:
    """The F1 on each fold of each setting's model, which predicts 1 above ``threshold``.

    A fold is left out if the other folds hold only one class, so that there is no minimum.
    """
    if not (settings and examples.folds):
        return {}
    rows = examples.training(TEST_SET).select(
        "fold", "label", vector_to_array("features")
    )
    # One task for each core, since a pass over a partition is shorter than the start of a task.
    packed = rows.mapInArrow(
        _pack_fold_blocks, "fold int, labels binary, design binary"
    )
    blocks = packed.coalesce(rows.sparkSession.sparkContext.defaultParallelism).rdd.map(
        _unpack_block
    )
    # A serialised cache would be decompressed again in every pass.
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        moments = _compute_training_moments(blocks, examples)
        folds = [fold for fold, (means, _) in moments.items() if 0 < means[-1] < 1]
        trials = list(itertools.product(dict.fromkeys(settings), folds))
        if not trials:
            return {}
        weights = _fit(blocks, examples, trials, moments)
        held_out = np.array([fold for _, fold in trials])
        hits, marked = _sum_over_blocks(
            blocks, _count_f1_terms, weights, held_out, threshold
        )
        return dict(zip(trials, (2 * hits / np.maximum(marked, 1)).tolist()))
    finally:
        blocks.unpersist()


def _compute_training_moments(blocks: RDD, examples: Examples) -> dict[int, tuple]:
    """For each held-out fold, the others' means and deviations of the features, then the label."""
    held_out = np.array(examples.folds)
    sizes = np.array([[examples.training_size(fold)] for fold in examples.folds])
    means = (
        _sum_over_blocks(blocks, _sum_moments, np.zeros_like(sizes), held_out)[0]
        / sizes
    )
    # Correcting by the first powers leaves a constant column no deviation from rounding.
    drift, squares = _sum_over_blocks(blocks, _sum_moments, means, held_out)
    spread = squares - drift**2 / sizes
    spread[spread <= squares * 1e-9] = 0
    return dict(
        zip(examples.folds, zip(means, np.sqrt(spread / np.maximum(sizes - 1, 1))))
    )


def _fit(
    blocks: RDD, examples: Examples, trials: Sequence[tuple], moments: dict[int, tuple]
) -> np.ndarray:
    """One row of weights, with the intercept last, for each setting and held-out fold.

    The search runs on centred and scaled features; the penalty is on the weights of the raw ones.
    """
    held_out = np.array([fold for _, fold in trials])
    sizes = np.array([examples.training_size(fold) for _, fold in trials])
    strengths = np.array([1 / setting.c_value for setting, _ in trials])
    means, deviations = np.array([moments[fold] for _, fold in trials]).swapaxes(0, 1)
    scales = np.divide(
        1, deviations, out=np.zeros_like(deviations), where=deviations > 0
    )
    to_raw = np.array([np.diag([*scale[:-1], 1]) for scale in scales])
    to_raw[:, -1, :-1] = -(means * scales)[:, :-1]

    def read(numbers: list[int], points: np.ndarray) -> Iterator[tuple]:
        weights = np.einsum("mij,mj->mi", to_raw[numbers], points)
        sums = _sum_over_blocks(blocks, _sum_losses, weights, held_out[numbers])
        pull = strengths[numbers, None] * weights[:, :-1]
        sums[:, 0] += (pull * weights[:, :-1]).sum(axis=1) / 2
        sums[:, 1:-1] += pull
        sums /= sizes[numbers, None]
        return zip(sums[:, 0], np.einsum("mij,mi->mj", to_raw[numbers], sums[:, 1:]))

    starts = np.zeros_like(means)
    starts[:, -1] = _logit(means[:, -1])
    searches = [
        minimise(start, setting.max_iter) for start, (setting, _) in zip(starts, trials)
    ]
    return np.einsum("mij,mj->mi", to_raw, run_optimisers_batched(searches, read))


def _sum_over_blocks(blocks: RDD, summarise, *arguments) -> np.ndarray:
    return blocks.map(partial(summarise, *arguments)).reduce(operator.add)


def _pack_fold_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows into one matrix for each fold, with a last column of ones for the intercept."""
    for batch in batches:
        folds, labels = batch[0].to_numpy(), batch[1].to_numpy().astype(float)
        features = batch[2].flatten().to_numpy().reshape(batch.num_rows, -1)
        design = np.column_stack([features, np.ones(batch.num_rows)])
        present = np.unique(folds).astype("int32")
        columns = [
            [part[folds == fold].tobytes() for fold in present]
            for part in (labels, design)
        ]
        yield pa.record_batch([present, *columns], ["fold", "labels", "design"])


def _unpack_block(block: Row) -> tuple:
    labels = np.frombuffer(block.labels)
    return block.fold, labels, np.frombuffer(block.design).reshape(len(labels), -1)


def _sum_moments(centres: np.ndarray, held_out: np.ndarray, block: tuple) -> np.ndarray:
    """The sums of offsets and their squares, taken from one row and then moved to each centre."""
    fold, labels, design = block
    values = np.column_stack([design[:, :-1], labels])
    offsets = values - values[0]
    shifts = values[0] - centres
    drift = offsets.sum(axis=0)
    squares = (offsets**2).sum(axis=0)
    moved = drift + len(values) * shifts
    return (
        np.array([moved, squares + (drift + moved) * shifts])
        * (held_out != fold)[:, None]
    )


def _sum_losses(weights: np.ndarray, held_out: np.ndarray, block: tuple) -> np.ndarray:
    """The log loss, followed by its gradient, of every model that learns from a block."""
    fold, labels, design = block
    learns = held_out != fold
    signs = 1 - 2 * labels[:, None]
    learners = weights[learns]
    chunks = (
        slice(start, start + _CHUNK_ROWS)
        for start in range(0, len(labels), _CHUNK_ROWS)
    )
    sums = np.zeros((len(weights), 1 + design.shape[1]))
    sums[learns] = sum(
        _chunk_losses(learners, design[chunk] * signs[chunk]) for chunk in chunks
    )
    return sums


def _chunk_losses(weights: np.ndarray, signed: np.ndarray) -> np.ndarray:
    """Loss and gradient over a few rows, of which those of class 1 are negated.

    A row's loss is ``max(m, 0) + log(1 + exp(-|m|))`` for its margin ``m``. One logarithm of a
    product serves all rows, and the same factors give each row's chance of the wrong class.
    """
    against = signed @ weights.T
    factors = np.exp(-np.abs(against))
    factors += 1
    losses = np.maximum(against, 0).sum(axis=0) + np.log(factors.prod(axis=0))
    wrong = np.reciprocal(factors, out=factors)
    wrong -= 0.5
    np.copysign(wrong, against, out=wrong)
    wrong += 0.5
    return np.column_stack([losses, wrong.T @ signed])


def _count_f1_terms(
    weights: np.ndarray, held_out: np.ndarray, threshold: float, block: tuple
) -> np.ndarray:
    """The hits, and the predicted plus the true positives, of every model judged on a block."""
    fold, labels, design = block
    predicted = weights @ design.T > _logit(threshold)
    return np.array([predicted @ labels, predicted.sum(axis=1) + labels.sum()]) * (
        held_out == fold
    )


def _logit(chance):
    return np.log(chance / (1 - chance))
