"""End-to-end tests for the corpus pipeline. The credential in the test data is fake."""

from collections import Counter

import corpus_pipeline
from tallyloom.llm import bpe
from tallyloom.sources.tables import read_table, get_table_schema
from tests.llm.corpus import (
    collect_by_id,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, write_table

TEXT_WITH_SECRET = f"{generate_text(3, 80)} password = hunter2hunter2"


def write_test_corpus(root):
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(10, 40)}
    texts |= {
        1: None,
        2: "",
        3: TEXT_WITH_SECRET,
        4: "too short",
        5: "buy it now " * 40,
        6: generate_text(6, 5_000),
    }
    texts |= {
        41: texts[11],
        42: make_near_duplicate(texts[12], 0, 2),
        43: make_near_duplicate(texts[13], 0, 40),
    }
    records = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    return write_table(root, "documents", [*records, records[5]])


def test_pipeline_applies_every_stage(spark, tmp_path, output_dir):
    result_df = corpus_pipeline.run(
        spark, write_test_corpus(tmp_path), output_dir=output_dir
    )
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.schema == get_table_schema("documents") for df in stage_dfs[:-1])
    filtered, deduplicated, redacted, mixed, encoded = [
        Counter(row[0] for row in rows(df)) for df in stage_dfs
    ]
    assert filtered == Counter([3, 6, 15, *range(10, 40), 41, 42, 43])
    assert deduplicated == redacted == Counter([3, 6, *range(10, 40), 43])
    assert (
        mixed == encoded
        and mixed.keys() < redacted.keys()
        and max(mixed.values()) in (2, 3)
    )

    redacted_docs = collect_by_id(stage_dfs[2])
    assert redacted_docs[3]["text"] == TEXT_WITH_SECRET.replace(
        "hunter2hunter2", "[SECRET]"
    )
    assert all(doc["n_chars"] == len(doc["text"]) for doc in redacted_docs.values())
    tokens = bpe.Vocabulary.load().tokens
    for row in result_df.collect():
        assert row.round_trip_ok and row.n_tokens == len(row.token_ids)
        decoded = b"".join(tokens.take(row.token_ids).to_pylist()).decode()
        assert decoded == redacted_docs[row.doc_id]["text"]


def test_each_stage_handles_raw_rows_and_conflicting_columns(spark, tmp_path):
    write_table(tmp_path, "documents", [{}])
    docs_df = read_table(spark, write_test_corpus(tmp_path), "documents")
    docs_df = with_conflicting_columns(
        docs_df, ["kept", "component_id", "secrets", "copies", "token_ids", "row"]
    )
    *schema_preserving_stages, (_, encode_stage) = corpus_pipeline.STAGES
    for _, stage in schema_preserving_stages:
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.columns == docs_df.columns
        assert {row[5:] for row in rows(result_df)} == {("clash",) * 6}
    assert (
        encode_stage(spark, docs_df, str(tmp_path)).filter("round_trip_ok").count()
        == docs_df.count()
    )


def test_empty_table(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run(spark, write_table(tmp_path, "documents", []))) == []
    )
