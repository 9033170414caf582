"""Tests for the token record binary format, its index, and corruption and failure handling."""

import struct
import zlib
from itertools import accumulate
from unittest import mock

import numpy as np
import pytest
import xxhash
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext

from changewright.llm import token_records
from changewright.llm.token_records import (
    read_token_records,
    shuffle_index,
    write_token_records,
)
from tests.llm import corpora
from tests.llm.corpora import documents, random_text, word_tokenizer
from tests.llm.test_bpe import encode_with_library
from tests.support import to_multiset, configured

ROWS = corpora.edge_case_rows() + [
    (n, random_text(n, n % 50)) for n in range(300, 100, -1)
]


def expected_records(rows) -> list[tuple]:
    def text_hash(text):
        return int.from_bytes(
            xxhash.xxh64_digest((text or "").encode(), seed=42), signed=True
        )

    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], text_hash(row[1]))
    )
    sequences = [
        [*ids, 1]
        for ids in encode_with_library(
            word_tokenizer(), [text or "" for _, text in sorted_rows]
        )
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (row[0], offset, ids)
        for row, offset, ids in zip(sorted_rows, offsets, sequences)
    ]


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("records") / "a dataset"
    source_df = corpora.with_conflicting_columns(documents(spark, ROWS))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return output_dir, write_token_records(
            source_df, str(output_dir), word_tokenizer(), end_id=1
        )


def test_records_round_trip_with_token_offsets(dataset):
    output_dir, index_df = dataset
    expected = expected_records(ROWS)
    assert to_multiset(read_token_records(index_df, str(output_dir))) == to_multiset(
        expected
    )
    packed_row = read_token_records(
        index_df.filter("doc_id = 4"), str(output_dir), packed=True
    ).first()
    assert np.frombuffer(packed_row.ids, "<u4").tolist() == expected[5][2]


def test_files_can_be_read_sequentially_without_index(dataset):
    def masked_crc(content):
        checksum = zlib.crc32(content)
        return struct.pack(
            "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32
        )

    files = sorted(dataset[0].glob("records/*"))
    sequences = []
    content = b"".join(file.read_bytes() for file in files)
    while content:
        (length,) = struct.unpack_from("<Q", content)
        payload = content[12 : 12 + length]
        assert (content[8:12], content[12 + length :][:4]) == (
            masked_crc(content[:8]),
            masked_crc(payload),
        )
        sequences.append(np.frombuffer(payload[10:], "<u2").tolist())
        content = content[16 + length :]
    assert len(files) > 1
    assert sequences == [ids for _, _, ids in expected_records(ROWS)]


def test_shuffled_read_order_depends_only_on_seed(dataset):
    output_dir, index_df = dataset
    first_read, same_seed_read, other_seed_read = (
        [
            tuple(row)
            for row in read_token_records(
                shuffle_index(index_df, seed), str(output_dir)
            ).collect()
        ]
        for seed in (1, 1, 2)
    )
    assert first_read == same_seed_read != other_seed_read
    assert (
        sorted(first_read, key=lambda row: row[1])
        == expected_records(ROWS)
        != first_read
    )


def test_shuffled_read_opens_each_file_once(dataset):
    output_dir, index_df = dataset
    (index_batch,) = shuffle_index(index_df, 1).toArrow().combine_chunks().to_batches()
    filesystem = mock.Mock(wraps=LocalFileSystem())
    assert len(
        token_records._fetch_record_bytes(filesystem, str(output_dir), index_batch)
    ) == len(ROWS)
    assert filesystem.open_input_file.call_count == len(
        list(output_dir.glob("records/*"))
    )


def test_rows_with_same_id_are_spread_across_files(spark, tmp_path):
    rows = [(None, random_text(n, 3)) for n in range(200)] + [(7, "a copy")] * 200
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        index_df = write_token_records(
            documents(spark, rows), f"{tmp_path}/x", word_tokenizer(), 1
        )
    assert max(to_multiset(index_df.select("file")).values()) < 140
    assert to_multiset(read_token_records(index_df, f"{tmp_path}/x")) == to_multiset(
        expected_records(rows)
    )


def test_detects_corruption_and_truncation_at_every_byte():
    record = token_records.frame(None, np.array([7, 70000], np.uint32))
    doc_id, ids = token_records.unframe(record)
    assert (doc_id, ids.tolist()) == (None, [7, 70000])
    for offset in range(len(record)):
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(token_records.CorruptRecordError):
                token_records.unframe(corrupted)


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    def fail_once(*args):
        from changewright.llm.token_records import _write_shard

        yield from _write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    monkeypatch.setattr(token_records, "_write_shard", fail_once)
    rows = ROWS[-20:]
    output_dir = str(tmp_path / "out")
    index_df = write_token_records(
        documents(spark, rows), output_dir, word_tokenizer(), end_id=1
    )
    assert (
        len(list(tmp_path.glob("out/records/*")))
        == 2 * index_df.select("file").distinct().count()
    )
    assert to_multiset(read_token_records(index_df, output_dir)) == to_multiset(
        expected_records(rows)
    )


def test_empty_input_large_end_id_and_overwrite_protection(spark, tmp_path):
    empty_index_df = write_token_records(
        documents(spark, []), f"{tmp_path}/none", word_tokenizer(), 1
    )
    assert read_token_records(empty_index_df, f"{tmp_path}/none").collect() == []
    single_row_df = documents(spark, [(1, None)])
    index_df = write_token_records(
        single_row_df, f"{tmp_path}/one", word_tokenizer(), 2**20
    )
    assert to_multiset(read_token_records(index_df, f"{tmp_path}/one")) == to_multiset(
        [(1, 0, [2**20])]
    )
    with pytest.raises(FileExistsError):
        write_token_records(single_row_df, f"{tmp_path}/one", word_tokenizer(), 1)
