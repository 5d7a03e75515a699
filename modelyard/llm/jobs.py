"""Corpus processing jobs. Each takes a Spark session and the data directory, and processes a full table."""

from __future__ import annotations

from importlib import resources

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import (
    bpe,
    jaccard,
    lexical,
    merkle,
    neighbours,
    packing,
    quality,
    radix,
    sharding,
    token_counts,
    toxicity,
    warc,
)
from modelyard.llm.corpus import read_corpus_table
from modelyard.llm.fingerprints import Syncmers
from modelyard.llm.token_ids import count_token_ids, resolve_tokenizer_path
from modelyard.llm.toxicity_model import ToxicityModel
from modelyard.operators.joins import LookupTable
from modelyard.session import checkpoint, resolve_output_dir
from modelyard.sources.files import write_and_reload
from modelyard.sources.filesystem import escape_glob, qualified_uri

__all__ = [
    "benchmark_search",
    "document_bpe_round_trip",
    "document_exact_duplicates",
    "document_fingerprints",
    "document_manifest",
    "document_near_duplicates",
    "document_quality_sample",
    "document_sequences",
    "document_shards",
    "document_token_counts",
    "document_toxicity",
    "embedding_neighbours",
    "page_archives",
]

SEQUENCE_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def document_bpe_round_trip(
    spark: SparkSession,
    data_dir: str,
    ranks: str = "byte_bpe_50k.tiktoken",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode and decode every document and hash both results, to verify tokenization without storing the tokens."""
    codec = bpe.BytePairCodec(
        spark, bpe.read_ranks(resolve_tokenizer_path(ranks, tokenizer_dir))
    )
    encoded = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode("text")["ids"].alias("ids")
    )
    return encoded.select(
        "doc_id",
        count_token_ids("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def document_near_duplicates(
    spark: SparkSession, data_dir: str, words: int = 5, percent: int = 80
) -> DataFrame:
    """Group exact and near-duplicate documents by the Jaccard similarity of their word n-grams."""
    return jaccard.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), words, percent
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = toxicity.TOXICITY_THRESHOLD
) -> DataFrame:
    """Score every document for toxicity and flag the one-third holdout set excluded from training."""
    score = toxicity.toxicity_score(
        spark, "text", train_corpus_toxicity_model(spark, data_dir)
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = documents.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % query_every == 0), embeddings, k
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, k: int = 24, s: int = 5
) -> DataFrame:
    """Fingerprint every document, so that shared passages can be located later without the original text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", Syncmers(k, s).fingerprint("text").alias("fingerprint")
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "piece_bpe_32k.model",
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's context window."""
    counts = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(
            spark, "text", resolve_tokenizer_path(tokenizer, tokenizer_dir)
        ).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = sharding.SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard assignment."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sharded = sharding.write_shards(
        documents, f"{resolve_output_dir(spark, output_dir)}/shards", max_bytes
    )
    return sharded.select("doc_id", "shard", "hash_prefix", "n_bytes")


def page_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    revisit_from_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read them back and return the record metadata."""
    archive_dir = f"{resolve_output_dir(spark, output_dir)}/archives"
    warc.write_warc(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, revisit_from_bytes
    )
    headers = F.col("headers")
    content_length = F.col("http_headers")["content-length"].cast("long")
    return warc.read_warc(spark, archive_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        F.when(headers["warc-type"] == "revisit", content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def document_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = SEQUENCE_TOKENIZER,
    tokenizer_dir: str | None = None,
    end_id: int = END_OF_DOCUMENT_ID,
    window: int = 4096,
) -> DataFrame:
    """Pack all documents into training sequences and return the position and checksum of each chunk."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.pack_documents(
        documents, resolve_tokenizer_path(tokenizer, tokenizer_dir), end_id, window
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_quality_sample(
    spark: SparkSession, data_dir: str, size: int | None = None
) -> DataFrame:
    """Weight each document by similarity to those labelled good, and select documents by importance resampling."""
    log_ratios, threshold = fit_corpus_quality_filter(spark, data_dir)
    return quality.resample(
        read_corpus_table(spark, data_dir, "documents"), log_ratios, size, threshold
    )


def document_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arity: int = 3,
    previous_dir: str | None = None,
) -> DataFrame:
    """Write a Merkle manifest, so that a copy of any document can be verified against a single root hash.

    If ``previous_dir`` (the output directory of a previous run) is set, the documents are an incremental update to
    that run's corpus. The new manifest covers both, without needing the text of the earlier documents.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    shape = merkle.TreeShape(arity)
    path = f"{resolve_output_dir(spark, output_dir)}/manifest"
    if previous_dir is None:
        return write_and_reload(merkle.build_manifest(documents, shape=shape), path)
    if qualified_uri(
        spark, previous_path := f"{previous_dir}/manifest"
    ) == qualified_uri(spark, path):
        raise ValueError(
            "An update needs another output folder, so that a failure can't destroy the earlier manifest."
        )
    return write_and_reload(
        merkle.update_manifest(
            spark.read.parquet(escape_glob(previous_path)), documents, shape=shape
        ),
        path,
    )


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, keeping the one with the maximum id in each group."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return radix.find_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), carry={"text_sha256": digest}
    )


def benchmark_search(
    spark: SparkSession, data_dir: str, k: int = 50, k1: int = 200, b: int = 50
) -> DataFrame:
    """Rank documents by BM25 for each benchmark item, to detect possible benchmark contamination in the corpus."""
    queries, documents = (
        read_corpus_table(spark, data_dir, name) for name in ("benchmark", "documents")
    )
    return lexical.search(queries, documents, k, lexical.BM25Params(k1, b))


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    return toxicity.fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def fit_corpus_quality_filter(
    spark: SparkSession, data_dir: str, raw: DataFrame | None = None
) -> tuple[np.ndarray, float]:
    """Fit the log importance ratios of documents labelled good to ``raw`` (default: all documents), and a threshold.

    The labelled texts are always included in the raw distribution, so their weights are comparable to those of ``raw``.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        F.col("quality").isin(0, 1)
    )
    label_lookup = LookupTable(
        labels.select("doc_id", (F.col("quality") == 1).alias("good")).distinct()
    )
    labelled = checkpoint(
        label_lookup.attach(documents, ["doc_id"], "inner").drop("doc_id")
    )
    return quality.fit_quality_filter(
        documents if raw is None else raw.select("text").union(labelled.select("text")),
        labelled,
    )


def get_sql_statements() -> dict[str, str]:
    """Return the equivalent DuckDB query, using default options, for each job that can be expressed in SQL."""
    sql_files = (
        file
        for file in resources.files(__package__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def _is_holdout() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
