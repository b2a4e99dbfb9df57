"""Tests for language identification: held-out accuracy and parity with exact kernel ridge regression."""

import random
import zlib

import numpy as np
import pytest

from tallyloom.llm import language
from tallyloom.llm.queries import language_predictions
from tallyloom.sources.literals import create_small_table
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import rows, write_table

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["sz", "cz", "wy", "ło"],
    "cc": ["語", "日", "の"],
}


def generate_sentence(lang, seed, n_words=12):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(n_words))


TRAINING_EXAMPLES = [
    (generate_sentence(lang, seed), lang) for lang in SYLLABLES for seed in range(8)
]


def train_model(spark, examples, **train_kwargs):
    labelled_df = create_small_table(spark, examples, "text string, lang string")
    return language.train_language_model(
        with_conflicting_columns(labelled_df, ["draw", "label"]), **train_kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    ignored_examples = [
        (None, "dd"),
        ("123", "dd"),
        ("kalo", None),
        *TRAINING_EXAMPLES[:1] * 50,
    ]
    return train_model(spark, TRAINING_EXAMPLES + ignored_examples)


def test_ngram_features_are_independent_of_chunk_size(monkeypatch):
    features = language.hash_ngram_features(["AbcAb", "cab"], 3)
    assert features.sum(axis=1).tolist() == [4 + 5 + 5, 4 + 4 + 3]
    assert (features[0] & features[1]).sum() == 4 + 3 + 2
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 2)
    assert np.array_equal(language.hash_ngram_features(["AbcAb", "cab"], 3), features)


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, model
):
    texts = [
        f"{generate_sentence(lang, 99, 3)} {generate_sentence('aa', 98, 1)}"
        for lang in SYLLABLES
    ]
    features = language.hash_ngram_features(
        [*texts, *[text for text, _ in TRAINING_EXAMPLES]], 3
    ).astype(float)
    unit_vectors = features / np.linalg.norm(features, axis=1, keepdims=True)
    kernel = unit_vectors @ unit_vectors[3:].T
    targets = [[lang == label for lang in SYLLABLES] for _, label in TRAINING_EXAMPLES]
    margins = kernel[:3] @ np.linalg.solve(
        kernel[3:] + 0.1 * np.eye(len(TRAINING_EXAMPLES)), targets
    )
    predictions = collect_by_id(
        language.identify_languages(make_documents(spark, texts), model)
    )
    assert [predictions[doc_id]["lang_pred"] for doc_id in range(3)] == list(SYLLABLES)
    assert [predictions[doc_id]["score"] for doc_id in range(3)] == pytest.approx(
        margins.max(axis=1), abs=1e-4
    )


def test_edge_case_and_long_texts(spark, model):
    padded_text = "1 " * 600_000 + generate_sentence("bb", 1)
    texts = [
        None,
        "",
        "12 + 😀",
        generate_sentence("aa", 50).upper(),
        padded_text,
        padded_text,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), ["score", "lang_pred"]
    )
    predictions = rows(
        language.identify_languages(docs_df, model).select(
            "doc_id", "lang_pred", "score"
        )
    )
    assert [lang for _, lang, _ in predictions] == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
        "bb",
    ]
    assert all(
        score == 0 if lang == "und" else 0 < score <= 1
        for _, lang, score in predictions
    )


def test_small_training_sample_includes_rare_language(spark):
    examples = [
        *[(generate_sentence("aa", seed), "aa") for seed in range(300)],
        (generate_sentence("cc", 0), "cc"),
    ]
    small_model = train_model(spark, examples, max_examples=10, n_landmarks=4)
    predictions_df = language.identify_languages(
        make_documents(spark, [generate_sentence("cc", 5)]), small_model
    )
    assert rows(predictions_df.select("lang_pred")) == [("cc",)]


def test_unlabelled_and_empty_tables(spark, tmp_path):
    unlabelled_dir = write_table(
        tmp_path / "unlabelled", "documents", [(1, "some text")]
    )
    assert rows(language_predictions(spark, unlabelled_dir)) == [(1, False, "und", 0.0)]
    assert (
        rows(language_predictions(spark, write_table(tmp_path, "documents", []))) == []
    )


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    docs = read_sample_documents(data_dir)
    labels = {doc["doc_id"]: doc["lang"] for doc in docs}
    held_out_labels = {
        doc_id: lang
        for doc_id, lang in labels.items()
        if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    masked_docs = [
        doc | {"lang": "leak"} if doc["doc_id"] in held_out_labels else doc
        for doc in docs
    ]
    predictions = collect_by_id(
        language_predictions(spark, write_table(tmp_path, "documents", masked_docs))
    )
    assert len(predictions) == len(docs)
    assert {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    } == held_out_labels.keys()
    assert all(row["lang_pred"] != "leak" for row in predictions.values())
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == lang
                for doc_id, lang in held_out_labels.items()
            ]
        )
        >= 0.95
    )
