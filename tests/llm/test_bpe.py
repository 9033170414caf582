"""Test chunked BPE encoding against full-text encoding with the `tokenizers` library."""

import json
import sys
from pathlib import Path
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from changewright.llm import bpe, word_encoder
from changewright.llm.word_encoder import WordEncoder
from changewright.llm.workers import flatten_to_bytes
from tests.llm import corpora
from tests.llm.corpora import byte_tokenizer, documents, random_text, word_tokenizer
from tests.support import (
    generate_all_strings,
    to_multiset,
    configured,
    make_df,
    physical_plan,
)


def encode_with_library(tokenizer_path: str, texts: list[str]) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch_fast(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def encode_texts(encoder: WordEncoder, texts: list[str]) -> list[list[int]]:
    return [
        ids.tolist() for ids in encoder.encode_each([text.encode() for text in texts])
    ]


def get_chunk_bounds(text: str, chunk_bytes: int) -> list[int]:
    return bpe.find_chunk_bounds(
        *flatten_to_bytes(pa.array([text])), chunk_bytes
    ).tolist()


@pytest.mark.parametrize("file", [byte_tokenizer, word_tokenizer])
def test_per_word_encoding_matches_full_text_encoding(file, monkeypatch):
    monkeypatch.setattr(word_encoder, "MEMO_WORDS", 50)
    characters = [chr(code) for code in range(0x3100)] + ["﻿", chr(sys.maxunicode)]
    texts = [
        f"a{c}\n\nb {c} {c}{c}.{c} ,{c}'s" for c in characters
    ] + generate_all_strings("a' \n.s ", 4)
    encoder = WordEncoder(Path(file()).read_text())
    assert encoder.splits_at_words and encoder._spelling
    assert encode_texts(encoder, texts) == encode_with_library(file(), texts)
    assert encode_texts(encoder, texts[::-1]) == encode_with_library(
        file(), texts[::-1]
    )


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(byte_tokenizer()).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    encoder = WordEncoder(json.dumps(config))
    texts = ["a, b.\nc", "", "d"]
    assert not encoder.splits_at_words
    assert encode_texts(encoder, texts) == encode_with_library(
        str(tmp_path / "prefixed.json"), texts
    )


def test_chunk_boundaries_are_content_defined():
    passage = random_text(1, 3000)
    prefix = random_text(2, 77) + " "
    original_bounds = get_chunk_bounds(passage, 128)
    offset = len(prefix.encode())
    shifted_bounds = {
        bound - offset for bound in get_chunk_bounds(prefix + passage, 128)
    }
    assert 100 < len(passage.encode()) / len(original_bounds) < 200
    assert set(original_bounds[2:]) <= shifted_bounds


@pytest.mark.parametrize("seed", range(20))
def test_assembly_repairs_tokens_at_arbitrary_chunk_boundaries(seed):
    rng = Random(seed)
    tokenizer_json = Path(byte_tokenizer()).read_text()
    parts = [
        *filter(None, corpora.EDGE_CASE_TEXTS[:10]),
        "'",
        "ll",
        "   ",
        "international",
        "ization",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(8)]
    encoder = word_encoder.encoder_for(tokenizer_json)
    reused_chunks = []
    for text in texts:
        char_offsets = sorted({0, len(text), *rng.choices(range(len(text) + 1), k=30)})
        byte_offsets = [len(text[:offset].encode()) for offset in char_offsets]
        chunks = encoder.encode_each(
            [text.encode()[a:b] for a, b in zip(byte_offsets, byte_offsets[1:])]
        )
        spans = zip(byte_offsets, byte_offsets[1:], chunks)
        reused_chunks.append(
            [{"start": a, "end": b, "ids": c.tobytes()} for a, b, c in spans][::2]
        )
    ids, bounds = bpe.assemble_token_ids(
        [text.encode() for text in texts], reused_chunks, tokenizer_json
    )
    actual = [part.tolist() for part in np.split(ids, bounds[1:-1])]
    assert actual == encode_with_library(byte_tokenizer(), texts)


def test_ignores_reused_ids_on_hash_collision():
    colliding_chunks = [{"start": 0, "end": 5, "ids": np.array([15496], "H").tobytes()}]
    ids, _ = bpe.assemble_token_ids(
        [b"Other words"], [colliding_chunks], Path(byte_tokenizer()).read_text()
    )
    assert [ids.tolist()] == encode_with_library(byte_tokenizer(), ["Other words"])


def test_finds_first_occurrence_of_each_duplicate_chunk(spark):
    rows = [
        (1, 0, 9, 100),
        (1, 9, 20, 200),
        (2, 4, 13, 100),
        (3, 0, 9, 100),
        (3, 9, 30, 300),
    ]
    chunks_df = make_df(spark, rows, "row long, start int, end int, digest long")
    assert [tuple(row) for row in bpe.find_first_occurrences(chunks_df).collect()] == [
        (1, [(0, 9, 100)])
    ]


def test_corpus_round_trips_and_shuffles_texts_once(spark):
    passage = random_text("shared", 300)
    rows = corpora.edge_case_rows() + [
        (100 + n, random_text(n, n) + passage[n:] + "!" * n) for n in range(40)
    ]
    texts = [text or "" for _, text in rows]
    source_df = corpora.with_conflicting_columns(documents(spark, rows))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        encoded_df = bpe.encode_documents(
            source_df, byte_tokenizer(), chunk_bytes=32, decode=True
        )
        actual = to_multiset(encoded_df)
    assert actual == to_multiset(
        zip(
            (row[0] for row in rows),
            encode_with_library(byte_tokenizer(), texts),
            texts,
        )
    )
    assert "ReusedExchange" in physical_plan(encoded_df)


def test_shared_passage_is_not_reencoded(spark, monkeypatch):
    encoded_bytes = spark.sparkContext.accumulator(0)

    def assemble_and_count(*args):
        original_encode = WordEncoder.encode

        def encode_and_count(encoder, texts):
            encoded_bytes.add(len(flatten_to_bytes(texts)[0]))
            return original_encode(encoder, texts)

        word_encoder.encoder_for(args[0].value)
        with mock.patch.object(WordEncoder, "encode", encode_and_count):
            yield from bpe._assemble(*args)

    monkeypatch.setattr(bpe, "_assemble", assemble_and_count)
    texts = [f"{random_text(n, 5)} {random_text('shared', 3000)}" for n in range(20)]
    encoded_df = bpe.encode_documents(
        documents(spark, list(enumerate(texts))), byte_tokenizer()
    )
    assert to_multiset(encoded_df) == to_multiset(
        enumerate(encode_with_library(byte_tokenizer(), texts))
    )
    assert 0 < encoded_bytes.value < 0.3 * sum(map(len, texts))


def test_duplicate_rows_are_distributed_across_partitions(spark, split_hot_keys):
    text = random_text("copied", 200)
    duplicates_df = spark.range(0, 640, 1, 16).select(
        lit(7).alias("doc_id"), lit(text).alias("text")
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        encoded_df = bpe.encode_documents(duplicates_df, byte_tokenizer())
        rows = encoded_df.withColumn("task", spark_partition_id()).collect()
    assert [row.ids for row in rows] == encode_with_library(
        byte_tokenizer(), [text]
    ) * 640
    assert max(to_multiset([row.task] for row in rows).values()) <= 640 / 3


def test_decoding_matches_library_on_invalid_utf8(spark):
    rng = Random(0)
    tokenizer = Tokenizer.from_file(byte_tokenizer())
    id_lists = [rng.choices([*range(256), 50256, 60000], k=n) for n in range(60)]
    ids_df = make_df(
        spark,
        [*enumerate(id_lists), (None, None), (99, [None, -1, 64])],
        "doc_id long, ids array<int>",
    )
    expected = [
        (n, tokenizer.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(id_lists)
    ]
    assert to_multiset(bpe.decode_documents(ids_df, byte_tokenizer())) == to_multiset(
        [*expected, (None, ""), (99, "a")]
    )


def test_empty_input_and_invalid_arguments(spark):
    assert bpe.encode_documents(documents(spark, []), byte_tokenizer()).collect() == []
    with pytest.raises(ValueError, match="no byte-level BPE"):
        bpe.encode_documents(documents(spark, []), word_tokenizer())
    with pytest.raises(ValueError, match="at least 32 bytes"):
        bpe.encode_documents(documents(spark, []), byte_tokenizer(), chunk_bytes=1)
