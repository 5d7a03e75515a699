"""Score documents for toxicity with a recurrent network trained on labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.corpus import select_id_and_text, sanitize_text
from modelyard.llm.runtime import streaming_udf
from modelyard.llm.toxicity_model import ToxicityModelConfig, ToxicityModel
from modelyard.session import checkpoint
from modelyard.sources.tables import create_small_dataframe

TOXICITY_THRESHOLD = 0.7


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4000,
    bytes_per_label: int = 8 * 1024 * 1024,
    settings: ToxicityModelConfig = ToxicityModelConfig(),
) -> ToxicityModel:
    """Train on a seeded sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The sample contains deduplicated, untruncated texts, capped at ``rows_per_label`` rows and ``bytes_per_label``
    bytes per label. A text that exceeds the remaining budget is skipped and sampling continues. Only sampled texts
    are collected to the driver, and all of them are used for training. A document with both labels is treated as
    toxic; null labels and ids are ignored. The text is the model's only input.
    """
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = select_id_and_text(docs).withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), "text")
    )
    text_sizes = texts.select(
        "doc_id", "draw", F.octet_length("text").alias("bytes")
    ).distinct()
    labelled = checkpoint(
        text_sizes.join(doc_labels, "doc_id").drop("doc_id").distinct()
    )
    sample = pa.concat_tables(
        _take_within_budget(
            labelled.filter(F.col("toxic") == label)
            .orderBy("draw")
            .limit(rows_per_label),
            bytes_per_label,
        )
        for label in (0, 1)
    ).sort_by("draw")
    return ToxicityModel(
        _fetch_sampled_texts(texts, sample["draw"].combine_chunks()),
        sample["toxic"].to_numpy(),
        settings,
    )


def toxicity_score(
    spark: SparkSession, text: Column | str, model: ToxicityModel
) -> Column:
    """Return the maximum toxicity probability, from 0 to 1, over all windows of the text.

    Null, empty and wordless texts score 0. Identical texts get the same score. No shuffle is required.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    return streaming_udf(
        lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )(sanitize_text(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged.

    Null and empty texts are kept, a long text is dropped if any window is toxic, and duplicate rows are kept or
    dropped together. Ids and other columns do not affect the result, and empty input yields empty output.
    """
    return docs.filter(toxicity_score(docs.sparkSession, "text", model) < threshold)


def _take_within_budget(candidates: DataFrame, budget_bytes: int) -> pa.Table:
    table = candidates.toArrow()
    is_selected = np.zeros(len(table), bool)
    for i, size in enumerate(table["bytes"].to_pylist()):
        if size <= budget_bytes:
            is_selected[i], budget_bytes = True, budget_bytes - size
    return table.filter(is_selected)


def _fetch_sampled_texts(texts: DataFrame, sample_keys: pa.Array) -> pa.Array:
    keys_df = F.broadcast(
        create_small_dataframe(
            texts.sparkSession, zip(sample_keys.to_pylist()), "draw bigint"
        )
    )
    matched = (
        texts.join(keys_df, "draw", "left_semi")
        .groupBy("draw")
        .agg(F.max("text").alias("text"))
        .toArrow()
    )
    return (
        matched["text"]
        .combine_chunks()
        .take(pc.index_in(sample_keys, matched["draw"].combine_chunks()))
    )
