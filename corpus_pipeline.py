"""Five-stage pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage consumes the full output of the previous one. All stages except the last preserve the
``documents`` columns. See the operator docstrings for how nulls, ties and duplicate rows are
handled. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import bpe
from tallyloom.llm.jaccard import drop_near_duplicates
from tallyloom.llm.mixing import mix_documents
from tallyloom.llm.quality import filter_by_quality
from tallyloom.llm.queries import SOURCE_WEIGHTS
from tallyloom.llm.scratch import eager_shuffle_cleanup
from tallyloom.llm.secret_scan import redact_secrets
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import JobFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and sources whose documents mostly fail the checks."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one lowest-id row per near-duplicate cluster (five-word shingles, Jaccard >= 80%)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from each text and recompute ``n_chars``. Null texts stay null."""
    n_chars = F.coalesce(F.char_length("text"), "n_chars")
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents containing words, up to three times each, to match the source weights."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and verify the round trip. Null is treated as empty."""
    encoded = bpe.encode_and_verify(docs, bpe.Vocabulary.load())
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", n_tokens, "round_trip_ok"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("byte_bpe", tokenise),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet under the stage's name."""
    folder = JobFolder(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for name, stage in STAGES:
            docs = folder.store(name, stage(spark, docs, sf_dir))
    return docs
