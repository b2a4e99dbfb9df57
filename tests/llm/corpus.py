"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.literals import create_small_table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "ÉTÉ été",
    "no break em\u0085next line\x1cfile",
    "\x00\x00 nul\x00",
    "日本語のテキスト 😀😀 é",
    "trailing  \n\n",
    "  leading",
]


def generate_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate a text of random words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of the text by randomly replacing, deleting or inserting words."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"x{seed}y{edit}"], [], [words[pos], "also"]]
        )
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, using each text's position as its doc_id."""
    return create_small_table(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add columns whose names collide with those an operator creates."""
    return df.withColumns(
        {name: F.lit("clash") for name in names if name not in df.columns}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect all rows as dictionaries keyed by id, asserting that the ids are unique."""
    records = df.toArrow().to_pylist()
    records_by_id = {record[key]: record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id


def read_sample_documents(data_dir: str) -> list[dict]:
    """Read the sample documents table without Spark."""
    return pq.read_table(Path(data_dir, "documents.parquet")).to_pylist()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
