"""Test the queries on the supplied tables against SQL or pure-Python reference implementations."""

import hashlib
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from changewright.llm import queries, queries_sql
from tests.llm import (
    test_decontamination,
    test_pii,
    test_secrets,
    test_simhash,
    test_token_records,
)
from tests.llm.corpora import byte_tokenizer
from tests.llm.test_bpe import encode_with_library
from tests.support import make_arrow_table, assert_matches_sql, to_multiset


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def read_rows(folder, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def rows(folder):
    return read_rows(folder, "documents", "doc_id", "text")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.site_boilerplate_removal, queries_sql.SITE_BOILERPLATE_REMOVAL_SQL),
        (queries.url_verdicts, queries_sql.URL_RULE_VERDICTS_SQL),
        (queries.top_inner_products, queries_sql.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=["boilerplate", "urls", "top k"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder).drop("blocked_by"), folder, sql)


def test_bpe_digests(spark, folder, rows):
    encoded_docs = encode_with_library(byte_tokenizer(), [text for _, text in rows])
    assert to_multiset(queries.bpe_round_trip(spark, folder)) == to_multiset(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for (doc_id, text), ids in zip(rows, encoded_docs)
    )


def test_record_checksums(spark, folder, rows):
    assert to_multiset(queries.token_record_checksums(spark, folder)) == to_multiset(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in test_token_records.expected_records(rows)
    )


def test_packed_pieces(spark, folder, rows):
    encoded_docs = encode_with_library(byte_tokenizer(), [text for _, text in rows])
    ids_by_doc = {
        doc_id: np.array([*ids, 0], "<u4")
        for (doc_id, _), ids in zip(rows, encoded_docs)
    }
    pieces = queries.packed_pieces(spark, folder).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in sorted(pieces):
        assert (start, doc_tokens) == (doc_lengths[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        doc_lengths[doc_id] += length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.98 * 1024 * len(sequence_lengths)


def test_simhash_groups(spark, folder, rows):
    assert to_multiset(queries.simhash_groups(spark, folder)) == to_multiset(
        (doc_id, f"{test_simhash.plain_fingerprint(text):016x}", component)
        for (doc_id, text), component in zip(rows, test_simhash.reference_groups(rows))
    )


def test_benchmark_leaks(spark, folder, rows):
    items = read_rows(folder, "benchmark", "item_id", "text")
    assert to_multiset(
        queries.benchmark_leaks(spark, folder).drop("containment")
    ) == to_multiset(
        (doc_id, bool(leaks), ",".join(str(item) for item, _ in sorted(leaks)))
        for doc_id, leaks in test_decontamination.brute_force_leaks(rows, items, 0.8)
    )


@pytest.mark.parametrize(
    ("query", "plain_spans", "kinds"),
    [
        (queries.secret_spans, test_secrets.plain_spans, ["assign", "access", "hex"]),
        (
            queries.personal_data_spans,
            test_pii.plain_spans,
            ["email", "ip", "card", "phone"],
        ),
    ],
    ids=["secrets", "personal data"],
)
def test_span_digests(spark, folder, rows, query, plain_spans, kinds):
    results_by_doc = {row.doc_id: row for row in query(spark, folder).collect()}
    assert len(results_by_doc) == len(rows)
    for doc_id, text in rows:
        spans, row = plain_spans(text), results_by_doc[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(serialized_spans))
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(s[0] == k for s in spans) for k in kinds
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert sum(bool(row.spans) for row in results_by_doc.values()) < 0.06 * len(rows)


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = dict(read_rows(folder, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    confusion_matrix = to_multiset(
        (labels[r.doc_id], r.predicted)
        for r in scored
        if r.held_out and r.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )


def test_held_out_labels_do_not_affect_scores(spark, folder, tmp_path):
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(b"%d" % doc_id) % 5 == 0))
        for doc_id, toxic in read_rows(folder, "labels", "doc_id", "toxic")
    ]
    pq.write_table(
        make_arrow_table(flipped_labels, "doc_id bigint, toxic int"),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{folder}/documents.parquet", tmp_path)
    scored = queries.toxicity_scores(spark, folder).collect()
    assert {row.predicted for row in scored} == {0, 1}
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        scored
    )
