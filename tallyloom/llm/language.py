"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended-spectrum presence kernel: the number of character n-grams, of all
lengths up to a limit, that two texts share, normalized so that self-similarity is 1. The
Nyström method restricts the solution to a few landmark texts, and each language is fitted
one-vs-rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.ragged import as_bytes, to_binary_array, flatten_bytes
from tallyloom.sources.literals import create_small_table
from tallyloom.sources.workspace import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# N-grams are hashed into 2 ** BUCKET_BITS binary features.
BUCKET_BITS = 16
TEXT_BATCH_SIZE = 32
CHARACTERS_AT_ONCE = 1 << 20
TRAINING_TASKS = 8

_OVERSAMPLE_MARGIN = 32
_NUM_BUCKETS = 1 << BUCKET_BITS
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and per-language weights for each n-gram hash bucket.

    The kernel is an inner product of binary features, so the landmarks and their coefficients
    reduce to these weights. One matrix multiplication then scores a batch against all landmarks.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    max_order: int


def train_language_model(
    labeled_df: DataFrame,
    max_examples: int = 4_000,
    n_landmarks: int = 256,
    max_order: int = 3,
    ridge: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the full ``text`` and the ``lang`` label of at most ``max_examples`` rows.

    Distinct texts are sampled by a seeded hash with an equal quota per language, and landmarks are
    chosen round-robin across languages. Rows with no label or no letters are excluded. If no
    examples remain, the model has no languages.
    """
    examples, languages = _build_training_examples(
        labeled_df, max_examples, max_order, seed
    )
    if not languages:
        return LanguageModel((), np.zeros((_NUM_BUCKETS, 0), np.float32), max_order)
    landmarks_df = examples.orderBy("place", "label").limit(
        max(n_landmarks, len(languages))
    )
    landmarks = _to_packed_bit_matrix(landmarks_df.toArrow()["flags"])

    gram, responses = _compute_normal_equations(examples, landmarks, len(languages))
    overlap = np.array(
        [np.bitwise_count(landmarks & row).sum(axis=1) for row in landmarks], float
    )
    eigvals, eigvecs = np.linalg.eigh(
        overlap / np.sqrt(np.outer(*[overlap.diagonal()] * 2))
    )
    # The Nyström features of a text are its kernel values with the landmarks times this basis.
    basis = eigvecs[:, eigvals > 1e-6] / np.sqrt(eigvals[eigvals > 1e-6])
    regularized_gram = basis.T @ gram @ basis + ridge * np.eye(basis.shape[1])
    coefficients = basis @ np.linalg.solve(regularized_gram, basis.T @ responses)
    weights = _unpack_and_normalize(landmarks).T @ coefficients.astype(np.float32)
    return LanguageModel(languages, weights, max_order)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), predicted solely from each row's full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. All rows and columns are preserved,
    including duplicate rows; existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    label_names = pa.array([*model.languages, UNDETERMINED])

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        has_letter = regex.compile(LETTER_PATTERN).search
        for batch in batches:
            labels, scores = [], []
            for texts in _iter_text_batches(batch):
                features = hash_ngram_features(texts, model.max_order)
                norms = np.sqrt([[np.count_nonzero(row)] for row in features])
                margins = features.astype(np.float32) @ model.weights / norms
                undetermined = [
                    [-np.inf if has_letter(doc) else np.inf] for doc in texts
                ]
                margins = np.hstack([margins, undetermined])
                labels.append(margins.argmax(axis=1))
                scores.append(np.nan_to_num(margins.max(axis=1), posinf=0).clip(0, 1))
            columns = [label_names.take(np.concatenate(labels)), np.concatenate(scores)]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # Mark the UDF nondeterministic so Spark doesn't inline it into every use of its result.
    scored = docs.withColumn("score", predict_language.asNondeterministic()(text))
    return scored.withColumns(
        {name: F.col("score")[name] for name in ("lang_pred", "score")}
    )


def hash_ngram_features(texts: list[str], max_order: int) -> np.ndarray:
    """Hash each text's lowercased n-grams of length 1 to ``max_order`` into binary features."""
    features = np.zeros((len(texts), _NUM_BUCKETS), bool)
    for row, text in zip(features, texts):
        padded = f" {text.lower()} "
        for start in range(0, len(padded), CHARACTERS_AT_ONCE):
            chunk = padded[start : start + CHARACTERS_AT_ONCE + max_order - 1]
            code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
                np.uint64
            )
            hashes = np.ones(len(code_points) + 1, np.uint64)
            for order in range(min(max_order, len(code_points))):
                hashes = (hashes[:-1] + code_points[order:]) * _HASH_MULTIPLIER
                row[(hashes >> 64 - BUCKET_BITS).view(np.int64)] = True
    return features


def _build_training_examples(
    labeled_df: DataFrame, max_examples: int, max_order: int, seed: int
) -> tuple[DataFrame, tuple[str, ...]]:
    """Sample and featurize texts, returning the training examples and the languages.

    Each example has a ``label``, its rank within it (``place``) and packed features (``flags``).
    """
    valid_df = (
        labeled_df.select("lang", "text")
        .dropna()
        .filter(F.col("text").rlike(LETTER_PATTERN))
    )
    valid_df = valid_df.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    sampled, languages = _sample_per_language(
        materialize(valid_df.select("lang", "draw").distinct()), max_examples
    )

    @F.arrow_udf("binary")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in _iter_text_batches(batch):
                bits = np.packbits(hash_ngram_features(texts, max_order))
                yield to_binary_array(
                    bits, np.arange(len(texts) + 1) * (_NUM_BUCKETS // 8)
                ).cast(pa.binary())

    # The sample has at most ``max_examples`` rows, so it is safe to broadcast.
    texts = valid_df.join(F.broadcast(sampled), ["lang", "draw"]).select(
        "label", "place", "text"
    )
    examples = texts.distinct().repartition(TRAINING_TASKS, "place")
    examples = examples.select(
        "label", "place", extract_features("text").alias("flags")
    )
    return materialize(examples.sortWithinPartitions("place", "label")), languages


def _sample_per_language(
    hashes: DataFrame, max_examples: int
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return each language's smallest hashes, with ``label`` and ``place``, and the languages.

    A hash cutoff derived from each language's row count is applied on the executors, so only a
    small oversample is collected to the driver.
    """
    spark = hashes.sparkSession
    counts = dict(sorted(hashes.groupBy("lang").count().take(max_examples + 1)))
    if len(counts) > max_examples:
        raise ValueError("max_examples must allow one example of every language")
    quota = max_examples // max(len(counts), 1)
    oversample_size = 2 * quota + _OVERSAMPLE_MARGIN
    cutoffs = [
        (lang, (oversample_size / count - 0.5) * 2**64)
        for lang, count in counts.items()
    ]
    with_cutoffs = hashes.join(
        F.broadcast(create_small_table(spark, cutoffs, "lang string, bar double")),
        "lang",
    )
    candidates = {lang: [] for lang in counts}
    for lang, text_hash, _ in with_cutoffs.filter("draw <= bar").collect():
        candidates[lang].append(text_hash)
    rows = [
        (lang, text_hash, label, rank)
        for label, lang in enumerate(counts)
        for rank, text_hash in enumerate(sorted(candidates[lang])[:quota])
    ]
    return create_small_table(
        spark, rows, "lang string, draw bigint, label int, place int"
    ), tuple(counts)


def _compute_normal_equations(
    examples: DataFrame, landmarks: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return K'K and K'Y, where K is the example-landmark kernel and Y holds one-hot labels."""
    shape = len(landmarks), len(landmarks) + n_languages

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        landmark_matrix = _unpack_and_normalize(landmarks).T
        for batch in batches:
            for start in range(0, len(batch), TEXT_BATCH_SIZE):
                chunk = batch.slice(start, TEXT_BATCH_SIZE)
                kernel = (
                    _unpack_and_normalize(_to_packed_bit_matrix(chunk["flags"]))
                    @ landmark_matrix
                ).astype(float)
                targets = chunk["label"].to_numpy()[:, None] == np.arange(n_languages)
                sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partials = (
        examples.coalesce(TRAINING_TASKS)
        .mapInArrow(compute_partial_sums, "sums binary")
        .collect()
    )
    total = sum(np.frombuffer(row.sums).reshape(shape) for row in partials)
    return total[:, : len(landmarks)], total[:, len(landmarks) :]


def _iter_text_batches(batch: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(batch), TEXT_BATCH_SIZE):
        texts = as_bytes(batch.slice(start, TEXT_BATCH_SIZE)).to_numpy(
            zero_copy_only=False
        )
        yield [text.decode(errors="replace") for text in texts]


def _to_packed_bit_matrix(packed: pa.Array) -> np.ndarray:
    return flatten_bytes(packed)[0].reshape(len(packed), -1)


def _unpack_and_normalize(bits: np.ndarray) -> np.ndarray:
    """Unpack binary features into L2-normalized rows whose dot products are kernel values."""
    norms = np.sqrt(np.bitwise_count(bits).sum(axis=1, keepdims=True), dtype=np.float32)
    return np.unpackbits(bits, axis=1) / norms
