"""Pipeline from raw documents to packed training sequences: quality and toxicity filters, deduplication, packing.

Every stage takes the session, the output of the previous stage, and the input table directory.
Both classifiers are trained on the labelled documents in that directory. All stages but the last only filter rows
and preserve extra columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.llm import jaccard, jobs, packing, quality, toxicity
from modelyard.llm.corpus import read_corpus_table
from modelyard.llm.token_ids import resolve_tokenizer_path
from modelyard.session import resolve_output_dir
from modelyard.sources.files import write_and_reload


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, with the documents labelled good as the target distribution.

    Null and empty texts get a neutral weight, long texts are scored in full, and duplicate rows are kept or
    dropped together. If no document is labelled good, all documents are kept.
    """
    log_ratios, threshold = jobs.fit_corpus_quality_filter(spark, sf_dir, raw=docs)
    return quality.filter_by_resampling(docs, log_ratios, least_log_weight=threshold)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least one window that the recurrent network classifies as toxic.

    Null and empty texts are kept, every window of a long text is scored, and duplicate rows are kept or
    dropped together. If no document is labelled toxic, all documents are kept.
    """
    return toxicity.drop_toxic(docs, jobs.train_corpus_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Texts without words never match and are kept, as are rows with a null id. Rows sharing an id are reduced to one.
    """
    return jaccard.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, with ids and positions in the packed sequences.

    A null or empty text yields only the end-of-document token, long texts are chunked, and every row is packed.
    """
    return packing.pack_documents(
        docs, resolve_tokenizer_path(jobs.SEQUENCE_TOKENIZER), jobs.END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to ``<output_dir>/<stage>`` and reloading it."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
