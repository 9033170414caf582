"""Synthetic test documents, covering typical inputs and edge cases."""

from random import Random

from pyspark.sql.functions import create_map, lit

from changewright.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from tests.support import make_df

SYLLABLES = "ka lo mi ten ur sha bel or in été ßu ño qua zi ped".split()
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row id original score leaks lines kept shelves site_key column_0 fingerprint count ids start "
    "toxic _salt worker tokens digest path fault turns repair pieces wave"
).split()
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def random_text(seed, n_words: int) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "Two WORDS",
    "it's  they'll   x y   z　　w\x1c \x85 v",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|>",
    "漢字かな交じり文" * 60,
    "\U0001f600\U0001f1e9\U0001f1ea é İstanbul ΟΔΥΣΣΕΥΣ. \x00﻿",
    "x" * 3000,
    "0123456789" * 200,
]
# Long enough to exceed a single batch slice.
LONG_TEXT = random_text("long", 180_000)


def edge_case_rows() -> list[tuple]:
    """Return rows with every edge-case text, a very long text, and null and duplicate IDs."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (50, LONG_TEXT)]
    return [
        *rows,
        (None, random_text(1, 40)),
        (60, random_text(2, 40)),
        (60, random_text(2, 40)),
        (60, random_text(3, 40)),
    ]


def documents(spark, rows):
    return make_df(spark, rows, "doc_id bigint, text string").repartition(3)


def make_turns_df(spark, rows):
    return make_df(spark, rows, TURN_SCHEMA).repartition(3)


def with_conflicting_columns(df):
    """Add columns with problematic names and types, which filters must pass through unchanged."""
    dotted_map_column = {"a.b": create_map(lit("k"), lit(1))}
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS} | dotted_map_column
    )


def assert_columns_preserved(result_df, source_df) -> None:
    assert result_df.dtypes == source_df.dtypes
    assert [
        tuple(row)
        for row in result_df.select(*CONFLICTING_COLUMNS).distinct().collect()
    ] == [tuple(CONFLICTING_COLUMNS)]


def byte_tokenizer() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


def word_tokenizer() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)
