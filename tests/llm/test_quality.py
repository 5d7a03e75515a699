"""Tests that importance weights match reference counts and that resampling follows those weights."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from modelyard.llm import jobs, quality, votes
from modelyard.llm.corpus import TABLE_SCHEMAS
from modelyard.llm.quality import (
    fit_quality_filter,
    fit_log_ratios,
    extract_hashed_features,
    filter_by_resampling,
    resample,
)
from modelyard.llm.votes import HashedTokens, DuplicateWeights
from modelyard.sources.tables import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_records


def features(text):
    tokens = re.findall(r"[a-z]+|[0-9]+|[^a-z0-9\s]+", text.lower())
    masked_tokens = [
        None if token in tokens[max(i - 2, 0) : i] else token
        for i, token in enumerate(tokens)
    ]
    return [*masked_tokens, *zip(masked_tokens, masked_tokens[1:], strict=False)]


def generate_low_quality_text(seed):
    words = generate_text(40 + seed % 100, seed).split()
    return [
        "### ".join(words),
        " | ".join(words),
        " ".join([words[0]] * 30 + [words[1]] * 30),
    ][seed % 3]


def labelled(spark, good, bad=()):
    rows = [(text, True) for text in good] + [(text, False) for text in bad]
    return create_small_dataframe(spark, rows, "text string, good boolean").coalesce(3)


def test_weights_match_target_to_raw_likelihood_ratio(spark):
    raw = [
        "The cat sat.",
        "the cat ran, the dog ran",
        "Buy buy buy 4x4 now!!",
        "the dog sat. " * 100,
    ] * 30
    target = raw[:2] * 25
    raw_counts, target_counts = (
        Counter(f for text in set(texts) for f in features(text))
        for texts in (raw, target)
    )
    scale = target_counts.total() / raw_counts.total()
    prior = quality.PRIOR_COUNT
    feature_ratios = {
        f: math.log((target_counts[f] + prior) / (scale * raw_counts[f] + prior))
        for f in raw_counts
    }
    doc_ratios = [[feature_ratios[f] for f in features(text)] for text in raw]

    fitted_ratios = fit_log_ratios(
        create_documents_df(spark, raw),
        create_documents_df(spark, target),
        buckets=2**16,
    )
    actual = [
        row["log_weight"]
        for row in collect_records(
            resample(create_documents_df(spark, raw), fitted_ratios), "doc_id"
        )
    ]
    assert actual == pytest.approx(
        [
            sum(ratios) / math.hypot(1, len(ratios) / quality.PASSAGE_FEATURES)
            for ratios in doc_ratios
        ]
    )
    unscaled = collect_records(
        resample(
            create_documents_df(spark, raw), fitted_ratios, passage_features=math.inf
        ),
        "doc_id",
    )
    assert [row["log_weight"] for row in unscaled] == pytest.approx(
        list(map(sum, doc_ratios))
    )


def test_top_k_sampling_is_proportional_to_weights(spark, as_if_large):
    ratios = np.zeros(64)
    ratios[extract_hashed_features(HashedTokens.of(pa.array(["heavy"])), 64)[0]] = (
        math.log(3)
    )
    docs = create_documents_df(spark, ["heavy", "light"] * 10_000)
    rows = collect_records(resample(docs, ratios, size=1000), "sampling_key", "doc_id")
    assert [row["keep"] for row in rows] == [False] * 19_000 + [True] * 1000
    assert np.mean([row["doc_id"] % 2 == 0 for row in rows[-1000:]]) == pytest.approx(
        0.75, abs=0.04
    )
    assert (
        collect_records(
            resample(docs.repartition(5), ratios, size=1000), "sampling_key", "doc_id"
        )
        == rows
    )


def test_default_filter_drops_only_low_quality_documents(spark):
    clean_rows = [(seed, generate_text(1 + seed % 300, seed)) for seed in range(600)]
    expected_rows = [
        *clean_rows,
        clean_rows[7],
        (None, generate_text(50, 999)),
        (700, None),
        (701, ""),
        (702, generate_text(200_000, 1)),
    ]
    low_quality_rows = [
        (800 + seed, generate_low_quality_text(seed)) for seed in range(90)
    ] + [(None, generate_low_quality_text(0)), (7, generate_low_quality_text(1))]
    docs = with_clashing_columns(
        create_documents_df(spark, expected_rows + low_quality_rows), "row_key", "keep"
    )
    ratios, threshold = fit_quality_filter(
        docs, labelled(spark, [text for _, text in clean_rows[::3]])
    )
    result = filter_by_resampling(docs, ratios, least_log_weight=threshold)
    assert result.dtypes == docs.dtypes
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_records(result)
    ) == Counter(expected_rows)


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact", "near"])
@pytest.mark.parametrize(
    ("is_clean", "is_labelled"), [(False, True), (True, True), (True, False)]
)
def test_filtering_is_unchanged_when_a_third_of_rows_are_duplicates(
    spark, tmp_path, is_clean, is_labelled, ending
):
    # Both the clean and the corrupted texts are synthetic test data.
    rows = [(generate_text(40 + seed % 200, seed), 1) for seed in range(600)] + [
        (generate_low_quality_text(seed), 0) for seed in range(90)
    ]
    labelled_ids = list(range(0, len(rows), 2))
    duplicate_row = (
        (generate_text(150, 1000), 1)
        if is_clean
        else (" ".join(f"{n} %" for n in range(2000)), 0)
    )
    rows += [
        (duplicate_row[0] + ending.format(i), duplicate_row[1])
        for i in range(len(rows) // 2)
    ]
    labelled_ids += range(690, len(rows), 2) if is_labelled else []
    docs = create_documents_df(spark, [text for text, _ in rows])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = create_small_dataframe(
        spark,
        [(doc_id, rows[doc_id][1], 0) for doc_id in labelled_ids],
        TABLE_SCHEMAS["labels"],
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    sampled_df = jobs.document_quality_sample(spark, str(tmp_path)).filter("keep")
    for filtered_df in (
        sampled_df,
        corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)),
    ):
        assert {row.doc_id for row in filtered_df.select("doc_id").collect()} == {
            n for n, row in enumerate(rows) if row[1]
        }


def test_duplicates_do_not_change_ratios_or_threshold(spark, as_if_large):
    def fit_filter(good, bad):
        return fit_quality_filter(
            create_documents_df(spark, good + bad), labelled(spark, good, bad)
        )

    good = [generate_text(100, seed) for seed in range(60)]
    bad = [generate_low_quality_text(seed) for seed in range(12)]
    ratios, threshold = fit_filter(good, bad)
    ratios_with_duplicates, threshold_with_duplicates = fit_filter(
        good + good[:1] * 72, bad + bad[:1] * 72
    )
    assert (
        np.array_equal(ratios, ratios_with_duplicates)
        and threshold == threshold_with_duplicates
    )


@pytest.mark.parametrize("shift", [-100, 0, 100])
def test_threshold_tracks_labelled_weights_despite_label_noise(shift):
    good = {-300: 5, 0: 50, 10: 50}
    bad = {-200: 20, -60: 20, 10: 5}
    shifted = (
        {weight + shift: count for weight, count in counts.items()}
        for counts in (good, bad)
    )
    assert quality._find_threshold(*shifted) == shift - 30


def test_leave_one_out_weight_matches_refit_without_document(spark):
    texts = [generate_text(200, seed) for seed in range(8)]
    raw_df = create_documents_df(spark, texts)
    held_out_df = create_documents_df(spark, texts[:1])
    hashed_features = [
        extract_hashed_features(HashedTokens.of(pa.array(subset)), quality.NUM_BUCKETS)
        for subset in (texts[:1], texts, texts[:4])
    ]
    counts = (
        np.bincount(buckets, minlength=quality.NUM_BUCKETS)
        for buckets, _ in hashed_features[1:]
    )
    refit_ratios = fit_log_ratios(raw_df, create_documents_df(spark, texts[1:4]))
    expected = (
        resample(held_out_df, refit_ratios, passage_features=math.inf)
        .first()
        .log_weight
    )
    assert quality._leave_one_out_log_ratios(
        *hashed_features[0], *counts
    ).sum() == pytest.approx(expected)


@pytest.mark.parametrize(("share", "allowance"), [(votes.GROUP_SHARE, 1), (0.01, 10)])
def test_duplicate_group_weights_sum_to_cap_per_role(
    spark, monkeypatch, share, allowance
):
    monkeypatch.setattr(votes, "GROUP_SHARE", share)
    near_duplicates = [f"{generate_text(2000, 1)} {i}" for i in range(500)]
    texts = [
        *near_duplicates,
        *[generate_text(50, 2)] * 400,
        *(generate_text(50, seed) for seed in range(2, 100)),
        "",
        "x",
    ]
    roles = np.array([0] * 900 + [1] * 100)
    duplicate_weights = DuplicateWeights.count(
        create_small_dataframe(
            spark, zip(texts, roles.tolist()), "text string, role int"
        ).coalesce(3)
    )
    weights = duplicate_weights.of(HashedTokens.of(pa.array(texts)), roles)
    assert weights[:500].sum() == pytest.approx(allowance, abs=1) and weights[
        500:900
    ].sum() == pytest.approx(allowance)
    assert (
        set(weights[900:]) == {1}
        and len(duplicate_weights.keys) == 2 * votes.MIN_HASHES
    )


def test_empty_target_gives_uniform_weights(spark):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    ratios = fit_log_ratios(docs, create_documents_df(spark, []))
    for size, expected in (
        (None, len(EDGE_CASE_TEXTS)),
        (0, 0),
        (999, len(EDGE_CASE_TEXTS)),
    ):
        assert (
            resample(docs, ratios, size).filter("keep AND log_weight = 0").count()
            == expected
        )
