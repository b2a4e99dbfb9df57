"""Queries that run the corpus operators on a data directory's tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import bpe, language, mixing, quality, secret_scan, token_shards
from tallyloom.llm.embeddings import cluster_embeddings
from tallyloom.llm.jaccard import cluster_near_duplicates
from tallyloom.llm.passage_index import PassageIndex
from tallyloom.llm.passages import remove_repeated_passages
from tallyloom.operators.sizing import repartition_if_small
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import JobFolder

# Mixing weights, assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def shingle_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, min_percent: int = 85
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words, min_percent)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    return quality.evaluate_document_quality(_read_documents(spark, data_dir))


def passage_removal(
    spark: SparkSession,
    data_dir: str,
    *,
    min_bytes: int = 50,
    index_dir: str | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Deduplicate passages and return per-document removal counts and a hash of the kept bytes.

    If ``index_dir`` is set, the documents are added to that index as batch number ``batch``, and
    passages seen in earlier batches are removed as well.
    """
    if (index_dir is None) != (batch is None):
        raise ValueError("Give index_dir and batch together")
    docs = read_table(spark, data_dir, "documents")
    if index_dir is None:
        cleaned = remove_repeated_passages(docs, min_bytes)
    else:
        cleaned = PassageIndex(spark, index_dir, min_bytes).add(docs, batch)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of the token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(ranks_file)
    encoded = bpe.encode(_read_documents(spark, data_dir), vocabulary, packed=True)
    return bpe.decode(encoded.select("doc_id", "token_ids"), vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / bpe.ID_BYTES).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks_file: str | None = None,
    key: str = "",
    output_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token shards in training order and list the stored sequences."""
    shards = token_shards.write_training_shards(
        read_table(spark, data_dir, "documents"),
        bpe.Vocabulary.load(ranks_file),
        JobFolder(spark, "training_shards", output_dir).path("tokens"),
        key=key,
    )
    sequences = token_shards.read_sequences(spark, shards)
    return sequences.withColumn("tokens_sha256", F.sha2("tokens", 256)).drop("tokens")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a hash of the generic-rule findings."""
    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.train_language_model(docs.filter(~held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and flag one to keep per cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold)


def source_mix(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    return mixing.plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS, seed=seed)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))
