"""Synthetic texts and DataFrames for the corpus tests."""

import random
import string

from pyspark.sql import functions as F

from modelyard.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "a",
    "word ",
    "  two  spaces,\ttab\r\nand a break \n\n end  ",
    "It's we'll they'RE I'd 'tis o'clock rock'n'roll ''s 's x'l'll'",
    "Ünïcödé ΟΔΟΣ. İstanbul 東京は晴れ。 नमस्ते 🙂🙂 é ́x",
    "no break   wide　space   \x85 \x1c\x00 end",
    "3.14 1,000,000 ½ ٣٤ x2y",
    "<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b <s> </s> <unk> <0x0A>",
    "▁ a▁ b ▁▁ ▁c",
    "a" * 5000,
    " " * 300 + "x" + "!?" * 400,
]


def generate_words(count, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(count)
    ]


_VOCABULARY = generate_words(2000)
_WEIGHTS = [1 / rank for rank in range(3, len(_VOCABULARY) + 3)]


def generate_text(num_words, seed):
    """Generate random text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, _WEIGHTS, k=num_words)
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def create_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` tuples, or from plain texts with their index as the ID."""
    records = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_small_dataframe(
        spark, records, "doc_id bigint, text string"
    ).coalesce(3)


def with_clashing_columns(df, *names):
    """Add columns that collide with the operators' internal column names, plus a map column whose name needs quoting."""
    default_names = (
        "count",
        "row",
        "size",
        "document",
        "bucket",
        "digest",
        "_salt",
        "_digest",
        "rank",
        "score",
    )
    extra_columns = dict.fromkeys((*default_names, *names), F.lit("mine"))
    return df.withColumns(
        {**extra_columns, "a.b c": F.create_map(F.lit("k"), F.lit(1))}
    )
