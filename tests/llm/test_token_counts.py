"""Tests that token counts match the tokenizer libraries' counts for unsplit texts, regardless of split points."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from modelyard.llm import ragged
from modelyard.llm.token_counts import (
    AT_WORDS,
    NOWHERE,
    WITHOUT_SPACES,
    FileTokenizer,
    count_tokens,
)
from modelyard.llm.token_ids import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_records

SPLIT_RULES = {
    "piece_bpe_32k.model": WITHOUT_SPACES,
    "word_bpe_49k.json": AT_WORDS,
    "byte_bpe_50k.json": AT_WORDS,
}
FRAGMENTS = [
    *" \n\t\r.,!'▁ ́",
    "  ",
    "the",
    "A",
    "s",
    "é",
    "Á",
    "7",
    "東",
    "<|endoftext|>",
    "<s>",
]


@cache
def library(name):
    path = str(resolve_tokenizer_path(name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def own(name):
    return FileTokenizer(resolve_tokenizer_path(name))


@pytest.mark.parametrize("name", SPLIT_RULES)
def test_detects_safe_split_rule_for_each_tokenizer(name):
    assert own(name).safe_cuts == SPLIT_RULES[name]


@pytest.mark.parametrize("name", SPLIT_RULES)
@settings(max_examples=250, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_splitting_preserves_token_ids(name, texts):
    batch = pa.array(texts, pa.string())
    expected = list(map(library(name), texts))
    assert [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in own(name).ids(batch)
    ] == expected
    assert own(name).lengths(batch).tolist() == list(map(len, expected))


def test_letter_normalised_to_combining_mark_is_not_split_from_punctuation():
    name = "word_bpe_49k.json"
    texts = ["ALİ! café, ok", "\u0958, \ufb2a."]
    assert [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for ids in own(name).ids(pa.array(texts))
    ] == [library(name)(text) for text in texts]


def test_tokens_spanning_spaces_disable_splitting_and_saved_truncation_is_ignored(
    tmp_path,
):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["o", "f", " ", "t", "f ", "f t"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("f", " "), ("f ", "t")]))
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "phrases.json"))
    loaded_tokenizer = FileTokenizer(tmp_path / "phrases.json")
    assert loaded_tokenizer.safe_cuts == NOWHERE
    assert loaded_tokenizer.lengths(pa.array(["of t of t"])).tolist() == [5]


def test_batches_are_balanced_by_bytes_and_cover_all_rows():
    batches = ragged.balanced_slices(
        ragged.lengths_to_offsets([4, 4, 2, 30, 0, 9, 2]), 10
    )
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_counts_all_tokens_in_edge_case_duplicate_and_long_texts(spark):
    name = "piece_bpe_32k.model"
    passage = generate_text(2000, 1)
    texts = [*EDGE_CASE_TEXTS, passage, passage]
    docs = with_clashing_columns(
        create_documents_df(spark, [*texts, " ".join([passage] * 250)]), "n_tokens"
    )
    counts_df = docs.withColumn(
        "n_tokens", count_tokens(spark, "text", resolve_tokenizer_path(name))
    ).drop("text")
    expected = [len(library(name)(text or "")) for text in texts]
    assert [row["n_tokens"] for row in collect_records(counts_df, "doc_id")] == [
        *expected,
        250 * expected[-1],
    ]
