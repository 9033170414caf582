"""Test harmonic packing: lossless round trip, parity with a reference loop, and padding."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from changewright.llm.packing import LOCAL_ID_BITS, HarmonicPacker, pack_documents
from tests.llm import corpora
from tests.llm.corpora import byte_tokenizer, documents, random_text
from tests.llm.test_bpe import encode_with_library
from tests.support import to_multiset, configured, make_df, physical_plan

END = 50256


def bins_to_lists(bins):
    return [part.tolist() for part in np.split(bins.pieces, bins.bounds[1:-1])]


def assert_each_id_packed_once(sequences, rows, capacity):
    encoded_docs = encode_with_library(
        byte_tokenizer(), [text or "" for _, text in rows]
    )
    expected = Counter(
        (doc_id, len(ids) + 1, *indexed_token)
        for (doc_id, _), ids in zip(rows, encoded_docs)
        for indexed_token in enumerate([*ids, END])
    )
    actual = Counter()
    for _, n_tokens, ids, pieces in sequences:
        filled = 0
        for doc_id, start, length, doc_tokens, offset in pieces:
            assert offset == filled and length > 0
            filled += length
            indexed_tokens = enumerate(ids[offset:filled], start)
            actual.update((doc_id, doc_tokens, *pair) for pair in indexed_tokens)
        assert filled == n_tokens <= capacity
        assert ids[filled:] == (
            [] if filled.bit_count() == 1 else [END] * (capacity - filled)
        )
    assert actual == expected
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


@pytest.mark.parametrize("capacity", [1, 7, 100, 1024])
def test_bins_match_reference_with_one_open_bin_per_size_class(capacity):
    rng = Random(capacity)
    lengths = [rng.randint(1, rng.randint(1, capacity)) for _ in range(3000)]
    open_bins, closed_bins = defaultdict(list), []
    for index, length in enumerate(lengths):
        size_class = next(
            k for k in range(1, capacity + 1) if length * (k + 1) > capacity
        )
        open_bins[size_class].append(index)
        if len(open_bins[size_class]) == size_class:
            closed_bins.append(open_bins.pop(size_class))
    bins, pending = HarmonicPacker(capacity).fill(np.array(lengths))
    assert sorted(bins_to_lists(bins)) == sorted(closed_bins)
    assert sorted(pending) == sorted(sum(open_bins.values(), []))


@pytest.mark.parametrize("max_waste", [0, 32])
def test_pieces_respect_max_waste(max_waste):
    doc_lengths = np.arange(1, 3100)
    doc_indices, lengths = HarmonicPacker(1024, max_waste).cut(doc_lengths)
    assert np.bincount(doc_indices, lengths).tolist() == doc_lengths.tolist()
    assert (1024 // (1024 // lengths) - lengths).max() == max_waste


def test_unlimited_waste_splits_only_oversized_documents():
    doc_indices, lengths = HarmonicPacker(10, max_waste=10).cut(
        np.array([6, 10, 26, 1])
    )
    assert list(zip(doc_indices, lengths)) == [
        (0, 6),
        (1, 10),
        (2, 10),
        (2, 10),
        (2, 6),
        (3, 1),
    ]


def test_partial_bins_are_merged_when_they_fit():
    assert bins_to_lists(
        HarmonicPacker(100).close(np.array([40, 30, 30, 21, 1, 1]))
    ) == [[1, 2, 0], [3, 4, 5]]


@pytest.mark.parametrize("capacity", [100, 1024])
def test_edge_case_rows_round_trip(spark, capacity):
    rows = corpora.edge_case_rows() + [(n, random_text(n, n)) for n in range(100, 250)]
    source_df = corpora.with_conflicting_columns(documents(spark, rows))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 9}):
        sequences = pack_documents(source_df, byte_tokenizer(), END, capacity).collect()
    assert_each_id_packed_once(sequences, rows, capacity)


def test_packs_size_classes_per_partition_with_low_padding(spark):
    rng = Random(0)
    rows = [(n, random_text(n, int(rng.lognormvariate(4.5, 1)))) for n in range(3000)]
    source_df = make_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    packed_df = pack_documents(source_df, byte_tokenizer(), END).drop("ids")
    assert "Exchange" not in physical_plan(packed_df)
    sequences = packed_df.collect()
    assert sum(sequence.n_tokens for sequence in sequences) > 0.95 * 1024 * len(
        sequences
    )
    partial_bin_counts = Counter(
        sequence_id >> LOCAL_ID_BITS
        for sequence_id, _, pieces in sequences
        if {1024 // piece.length for piece in pieces} != {len(pieces)}
    )
    assert max(partial_bin_counts.values()) < 40 and len(sequences) > 1000


def test_packing_is_independent_of_row_order_within_partition(spark):
    def pack_rows(rows):
        source_df = make_df(spark, rows, "doc_id bigint, text string").coalesce(1)
        return to_multiset(pack_documents(source_df, byte_tokenizer(), END, 64))

    rows = [(n % 7 or None, random_text(n, n)) for n in range(40)]
    assert pack_rows(rows) == pack_rows(rows[::-1])


def test_empty_input_and_invalid_capacity(spark):
    assert pack_documents(documents(spark, []), byte_tokenizer(), END).collect() == []
    with pytest.raises(ValueError, match="must hold a token"):
        pack_documents(documents(spark, []), byte_tokenizer(), END, capacity=0)
