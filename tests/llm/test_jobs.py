"""End-to-end tests for the corpus jobs and pipeline, on sample and empty tables."""

import base64
import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from modelyard.llm import jobs
from modelyard.llm.corpus import TABLE_SCHEMAS
from modelyard.llm.token_ids import TOKEN_ID_DTYPE, resolve_tokenizer_path
from modelyard.llm.toxicity import TOXICITY_THRESHOLD
from modelyard.session import run_concurrently
from modelyard.sources.files import write_and_reload
from tests.llm.samples import with_clashing_columns
from tests.support import read_arrow_table, assert_same_rows, collect_records


def read_column_by_id(data_dir, table_name, column):
    table = read_arrow_table(data_dir, table_name)
    return dict(
        zip(table.column(0).to_pylist(), table[column].to_pylist(), strict=True)
    )


def run_reference_sql(job, **tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return (
            connection.sql(jobs.get_sql_statements()[job]).to_arrow_table().to_pylist()
        )


def reference_token_ids(tokenizer_name, data_dir):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    texts = read_column_by_id(data_dir, "documents", "text")
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("job", sorted(jobs.get_sql_statements()))
def test_job_matches_reference_sql(spark, small_dir, job):
    expected = run_reference_sql(
        job, **{table: read_arrow_table(small_dir, table) for table in TABLE_SCHEMAS}
    )
    assert_same_rows(collect_records(getattr(jobs, job)(spark, small_dir)), expected)


def test_bpe_round_trip_digests_match_token_ids_and_text(spark, tiny_dir):
    token_ids = reference_token_ids("byte_bpe_50k.json", tiny_dir)
    texts = read_column_by_id(tiny_dir, "documents", "text")
    payloads = {
        doc_id: (np.array(token_ids[doc_id], TOKEN_ID_DTYPE).tobytes(), text.encode())
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            *(hashlib.sha256(data).hexdigest() for data in payloads[doc_id]),
        )
        for doc_id in sorted(token_ids)
    ]
    assert (
        sorted(map(tuple, jobs.document_bpe_round_trip(spark, tiny_dir).collect()))
        == expected
    )


def test_sequence_segment_checksums_match_token_ids(spark, tiny_dir):
    token_ids = reference_token_ids(jobs.SEQUENCE_TOKENIZER, tiny_dir)
    segments = jobs.document_sequences(spark, tiny_dir).collect()
    assert sum(segment.length for segment in segments) == sum(
        len(doc_tokens) + 1 for doc_tokens in token_ids.values()
    )
    for segment in segments:
        doc_tokens = np.array(
            [*token_ids[segment.doc_id], jobs.END_OF_DOCUMENT_ID], TOKEN_ID_DTYPE
        )
        assert (segment.doc_tokens, segment.ids_crc32) == (
            len(doc_tokens),
            zlib.crc32(doc_tokens[segment.start :][: segment.length]),
        )


def test_token_counts_sizes_and_limit_flags_match_sentencepiece(spark, tiny_dir):
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    texts = sorted(read_column_by_id(tiny_dir, "documents", "text").items())
    expected_counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    actual = sorted(map(tuple, jobs.document_token_counts(spark, tiny_dir).collect()))
    assert actual == [(*row, row[2] > 4096) for row in expected_counts] and any(
        row[3] for row in actual
    )


def test_page_archives_have_payload_digests_and_duplicates_reference_first_page(
    spark, small_dir
):
    first_page_ids, expected = {}, []
    for page_id, html in sorted(read_column_by_id(small_dir, "pages", "html").items()):
        payload = (html or "").encode()
        dedup_fields = (
            ("response", None)
            if first_page_ids.setdefault(payload, page_id) == page_id
            else ("revisit", first_page_ids[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *dedup_fields,
            )
        )
    assert (
        sorted(map(tuple, jobs.page_archives(spark, small_dir).collect())) == expected
    )


def test_embedding_neighbours_meet_recall_target(spark, small_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_column_by_id(small_dir, "embeddings", "embedding").items()
            )
        ]
    )
    exact_neighbours = {
        query_id: np.argsort(np.linalg.norm(vectors - vectors[query_id], axis=1))[1:11]
        for query_id in range(0, len(vectors), 100)
    }
    actual = jobs.embedding_neighbours(spark, small_dir).collect()
    assert (
        len(actual) == 10 * len(exact_neighbours)
        and np.mean([row.vec_id in exact_neighbours[row.query_id] for row in actual])
        >= 0.9
    )


def test_toxicity_is_accurate_on_held_out_labels(spark, small_dir):
    labels = read_column_by_id(small_dir, "labels", "toxic")
    scored_rows = jobs.document_toxicity(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, small_dir, tmp_path):
    segments_df = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    source_table = read_arrow_table(small_dir, "documents")
    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.column_names == source_table.column_names for table in stage_outputs
    )
    high_quality_ids, non_toxic_ids, deduplicated_ids = (
        set(table["doc_id"].to_pylist()) for table in stage_outputs
    )

    def retention_rate(label_col, value, input_ids, output_ids):
        labelled_ids = {
            doc_id
            for doc_id, label in read_column_by_id(
                small_dir, "labels", label_col
            ).items()
            if label == value
        } & input_ids
        return len(labelled_ids & output_ids) / len(labelled_ids)

    all_ids = set(source_table["doc_id"].to_pylist())
    assert (
        retention_rate("quality", 1, all_ids, high_quality_ids) > 0.99
        and retention_rate("quality", 0, all_ids, high_quality_ids) < 0.1
    )
    assert (
        retention_rate("toxic", 0, high_quality_ids, non_toxic_ids) > 0.97
        and retention_rate("toxic", 1, high_quality_ids, non_toxic_ids) < 0.1
    )
    assert deduplicated_ids == {
        row["component_id"]
        for row in run_reference_sql(
            "document_near_duplicates", documents=stage_outputs[1]
        )
    }
    assert (
        {row.doc_id for row in segments_df.select("doc_id").collect()}
        == deduplicated_ids
        < non_toxic_ids
        < high_quality_ids
    )


def test_every_stage_handles_edge_case_rows(spark, small_dir, tmp_path):
    labels = read_arrow_table(small_dir, "labels").to_pylist()
    source_table = read_arrow_table(small_dir, "documents")
    texts = read_column_by_id(small_dir, "documents", "text")
    clean_texts = list(
        dict.fromkeys(
            texts[row["doc_id"]]
            for row in labels
            if (row["quality"], row["toxic"]) == (1, 0)
        )
    )
    rows = [
        (1, None),
        (2, ""),
        (3, clean_texts[0]),
        (3, clean_texts[0]),
        (None, clean_texts[1]),
        (4, "\n".join(clean_texts[3:])),
    ]
    # Another very long document, but a repetitive one, so the quality stage drops it.
    rows.append((5, f"{clean_texts[2]}\n" * 1000))
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], source_table.schema
    )
    docs_df = with_clashing_columns(
        spark.createDataFrame(table),
        "role",
        "keep",
        "draw",
        "component_id",
        "ids",
        "length",
    )
    # A single window can flag a document as toxic, so a very long one may be dropped even if its parts would pass.
    scores = jobs.train_corpus_toxicity_model(spark, small_dir).scores(
        table["text"].combine_chunks()
    )
    non_toxic_ids = [
        doc_id
        for (doc_id, _), score in zip(rows, scores, strict=True)
        if score < TOXICITY_THRESHOLD
    ]
    assert non_toxic_ids[:5] == [1, 2, 3, 3, None]
    expected_per_stage = map(
        Counter,
        (
            [1, 2, 3, 3, None, 4],
            non_toxic_ids,
            [1, 2, 3, None, 4, 5],
            [1, 2, 3, 3, None, 4, 5],
        ),
    )

    def count_doc_ids(result_df):
        per_doc_df = (
            result_df
            if result_df.dtypes == docs_df.dtypes
            else result_df.filter("start = 0")
        )
        return Counter(row.doc_id for row in per_doc_df.select("doc_id").collect())

    chained_df = docs_df
    remaining_ids = count_doc_ids(docs_df)
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_per_stage, strict=True
    ):
        assert count_doc_ids(stage(spark, docs_df, small_dir)) == expected
        chained_df = write_and_reload(
            stage(spark, chained_df, small_dir), f"{tmp_path}/{name}"
        )
        remaining_ids = remaining_ids & expected
        assert count_doc_ids(chained_df) == remaining_ids


def test_empty_tables_give_empty_results(spark, tiny_dir, tmp_path):
    for table in TABLE_SCHEMAS:
        pq.write_table(
            read_arrow_table(tiny_dir, table).slice(0, 0),
            Path(tmp_path, f"{table}.parquet"),
        )
    all_jobs = [corpus_pipeline.run, *(getattr(jobs, name) for name in jobs.__all__)]
    assert not any(
        run_concurrently(
            spark,
            lambda job: job(spark, str(tmp_path)).collect(),
            all_jobs,
            parallelism=4,
        )
    )
