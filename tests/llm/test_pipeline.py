"""Test the pipeline on a synthetic corpus in which every stage has something to remove."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import byte_tokenizer, random_text
from tests.llm.test_bpe import encode_with_library
from tests.support import make_arrow_table, to_multiset, make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = random_text("item", 30)
FOOTER = "\nAll rights reserved."
CLEAN_TEXTS = {n: random_text(n, 80).replace("\n", " ") for n in range(100)}
TOXIC_TEXTS = {
    n: f"grumph {random_text(n, 60)} snarkle grumph" for n in range(100, 130)
}


def write_tables(data_dir, texts):
    tables = {
        "documents": (
            [(n, text, "en", "site", len(text or "")) for n, text in texts.items()],
            SCHEMA,
        ),
        "labels": (
            [(n, int(n in TOXIC_TEXTS)) for n in texts if n < 125],
            "doc_id bigint, toxic int",
        ),
        "benchmark": ([(1, ITEM)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {
        n: text + FOOTER * (n % 2) for n, text in CLEAN_TEXTS.items()
    } | TOXIC_TEXTS
    # Document 200 is a duplicate only after the footer is removed.
    texts |= {
        200: CLEAN_TEXTS[0] + FOOTER,
        201: CLEAN_TEXTS[2].replace(" ", "  "),
        202: f"{random_text(-1, 500)} {ITEM}",
    }
    # Enough duplicates to misclassify the article as boilerplate if each counted as a distinct page.
    texts |= dict.fromkeys(range(300, 304), texts[5])
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, texts))
    encoded_docs = encode_with_library(byte_tokenizer(), list(CLEAN_TEXTS.values()))
    assert to_multiset(result_df) == to_multiset(
        (n, ids, len(ids), text)
        for (n, text), ids in zip(CLEAN_TEXTS.items(), encoded_docs)
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path, name):
    rows = [(n, text, None, None, None) for n, text in corpora.edge_case_rows()]
    source_df = corpora.with_conflicting_columns(make_df(spark, rows, SCHEMA))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, source_df, write_tables(tmp_path, CLEAN_TEXTS)
    )
    if name != "bpe":
        corpora.assert_columns_preserved(result_df, source_df)
    # Four texts have no words, and one row is duplicated.
    assert result_df.count() == len(rows) - 4 * (name == "simhash_near_dedup")


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, {})).collect() == []
