"""Finding personal data in texts.

Fixed patterns with checks find well-formed mail addresses, IP addresses, card numbers and
international phone numbers. A semi-Markov CRF weighs every run of tokens of the whole text and adds
what no pattern settles: names, street addresses, account and national phone numbers, spelled-out
mail addresses, and numbers that run into each other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from changewright.filesystem import RemotePath
from changewright.llm import semi_crf
from changewright.llm.documents import doc_id, row_hash, sanitize_text
from changewright.llm.pii_patterns import (
    PATTERN_KINDS,
    PREFILTER_PATTERN,
    Span,
    pattern_spans,
)
from changewright.llm.pii_segments import (
    N_SPAN_TEMPLATES,
    N_TOKEN_TEMPLATES,
    Dictionary,
    Tokens,
)
from changewright.llm.workers import prepare_workers, make_text_udf, to_python_list
from changewright.plans.scratch import materialize

KINDS = (*PATTERN_KINDS, "ssn", "iban", "address", "person")
MAX_EXAMPLES = 10_000
EXAMPLES_PER_STEP = 40
# Minimum number of examples a word must appear in to get its own features.
MIN_CUE_EXAMPLES = 8

# Matches up to 30 words. Words longer than 80 characters count as multiple words.
_PASSAGE_PATTERN = r"(?:\S{1,80}+\s*+){1,30}"
_WEIGHTS_SHAPE = (
    N_TOKEN_TEMPLATES + N_SPAN_TEMPLATES,
    semi_crf.FEATURES_PER_TEMPLATE,
    len(KINDS),
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
)

Batches = Iterator[pa.RecordBatch]


class Tagger:
    """A CRF and its vocabulary. Weights are zero except at the flat indices given in `cells`."""

    def __init__(
        self,
        dictionary: Dictionary,
        cues: Sequence[str],
        cells: Sequence[int] = (),
        weights: Sequence[float] = (),
    ):
        self._dictionary = dictionary
        self._cues = pa.array(cues, pa.large_string())
        dense_weights = np.bincount(
            np.asarray(cells, int), weights, np.prod(_WEIGHTS_SHAPE)
        ).reshape(_WEIGHTS_SHAPE)
        self.model = semi_crf.SemiCrfModel(dense_weights, N_SPAN_TEMPLATES)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Tagger:
        payload = json.loads(RemotePath(spark, path).read_text())
        dictionary = Dictionary(tuple(payload["ordinary"]), tuple(payload["proper"]))
        return Tagger(dictionary, payload["cues"], payload["cells"], payload["weights"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the tagger as a single JSON file. The file must not already exist."""
        (cells,) = np.nonzero(weights := self.model.weights.ravel())
        payload = {
            "ordinary": self._dictionary.ordinary,
            "proper": self._dictionary.proper,
            "cues": self._cues.to_pylist(),
            "cells": cells.tolist(),
            "weights": weights[cells].tolist(),
        }
        RemotePath(spark, path).publish_text(json.dumps(payload))

    def tokens(self, texts: pa.Array) -> Tokens:
        return Tokens(texts, self._dictionary, self._cues)

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the entity spans from the most likely labelling of each text."""
        tokens = self.tokens(texts)
        spans = [[] for _ in range(len(texts))]
        for start_token, end_token, kind in self.model.entities(tokens):
            offset = tokens.text_starts[text_idx := tokens.owners[start_token]]
            start = tokens.starts[start_token] - offset
            end = tokens.ends[end_token - 1] - offset
            spans[text_idx].append((KINDS[kind], int(start), int(end)))
        return spans


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return `doc_id` and a `personal_data` array of PII spans for each document.

    Each span has `kind`, `start`, `end` and `by_pattern` fields. The result includes all
    `pattern_spans` matches, plus any `tagger` entities that do not overlap them. Offsets are in
    code points, and `end` is exclusive. Spans are sorted by kind in `KINDS` order, then by start.
    Null or empty texts have no spans. Runtime scales with text length regardless of content.
    """
    spark = documents.sparkSession
    scan_udf = make_text_udf(
        spark, partial(_scan, spark.sparkContext.broadcast(tagger)), _FINDINGS_SCHEMA
    )
    return documents.select(doc_id(), scan_udf(sanitize_text()).alias("personal_data"))


def train_tagger(
    examples: DataFrame,
    dictionary: Dictionary = Dictionary(),
    max_examples: int = MAX_EXAMPLES,
    shards: int = 4,
    epochs: int = 3,
) -> Tagger:
    """Train a tagger on rows of `text` and `spans` (structs of `kind`, `start` and `end`).

    An optional `kinds` column restricts which entity kinds a row is labelled for. Up to
    `max_examples` rows are sampled by hash and split evenly across `shards` partitions. One model
    is trained per partition and the weights are averaged (Mann et al., 2009). Spans that are too
    long, split a token or have an unknown kind are ignored. With no examples, the resulting tagger
    detects nothing.
    """
    spark = examples.sparkSession
    prepare_workers(spark)
    kinds = col("kinds") if "kinds" in examples.columns else lit(None)
    training_df = examples.select(
        sanitize_text().alias("text"),
        "spans",
        coalesce(kinds, lit(list(KINDS))).alias("kinds"),
        xxhash64("text").alias("order"),
    )
    sample_df = materialize(
        training_df.orderBy("order").limit(max_examples), "examples"
    )
    words = regexp_extract_all(lower("text"), lit(r"\p{L}+|\p{Punct}"), 0)
    doc_freq_df = (
        sample_df.select(explode(array_distinct(words))).groupBy("col").count()
    )
    cues = sorted(
        word
        for word, _ in doc_freq_df.filter(col("count") >= MIN_CUE_EXAMPLES).collect()
    )

    fit_partition = partial(
        _fit_shard, spark.sparkContext.broadcast(dictionary), cues, epochs
    )
    shard_weights = (
        sample_df.repartition(shards)
        .mapInArrow(fit_partition, "cell long, weight double")
        .toArrow()
    )
    shard_weights = shard_weights.sort_by(
        [("cell", "ascending"), ("weight", "ascending")]
    )
    return Tagger(
        dictionary,
        cues,
        shard_weights["cell"].to_numpy(),
        shard_weights["weight"].to_numpy() / shards,
    )


def label_with_patterns(documents: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` passages and label them with `pattern_spans` for `train_tagger`.

    These examples adapt the tagger to the corpus, but provide no supervision for kinds that have no
    regex. Passages come from roughly `max_examples` documents, sampled by hash. Half of the quota
    is reserved for passages containing a digit or an at sign.
    """
    sample_modulus = max(documents.count() // max(max_examples, 1), 1)
    passage_array = regexp_extract_all(sanitize_text(), lit(_PASSAGE_PATTERN), 0)
    sampled_df = documents.filter(pmod(row_hash(), sample_modulus) == 0)
    passages_df = materialize(
        sampled_df.select(explode(passage_array).alias("text")).distinct(), "passages"
    )
    matches_prefilter = col("text").rlike(PREFILTER_PATTERN)
    matched_df, unmatched_df = (
        passages_df.filter(condition).orderBy(xxhash64("text")).limit(max_examples // 2)
        for condition in (matches_prefilter, ~matches_prefilter)
    )
    label_udf = make_text_udf(documents.sparkSession, _label, _SPANS_SCHEMA)
    return matched_df.union(unmatched_df).select(
        "text",
        label_udf(col("text")).alias("spans"),
        lit(list(PATTERN_KINDS)).alias("kinds"),
    )


def scan(texts: pa.Array, tagger: Tagger) -> list[list[tuple[str, int, int, bool]]]:
    findings = [[(*span, False) for span in spans] for spans in tagger.tag(texts)]
    for text_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[text_idx].as_py()
        matches, match_mask = [
            (*span, True) for span in pattern_spans(text)
        ], bytearray(len(text))
        for _, start, end, _ in matches:
            match_mask[start:end] = b"\1" * (end - start)
        findings[text_idx] = matches + [
            s for s in findings[text_idx] if not any(match_mask[s[1] : s[2]])
        ]
    return [
        sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))
        for spans in findings
    ]


def _scan(tagger: Broadcast, texts: pa.Array) -> list[list[tuple]]:
    return scan(texts, tagger.value)


def _label(texts: pa.Array) -> list[list[Span]]:
    return list(map(pattern_spans, to_python_list(texts)))


def _fit_shard(
    dictionary: Broadcast, cues: list[str], epochs: int, batches: Batches
) -> Batches:
    tagger = Tagger(dictionary.value, cues)
    rows = sorted(
        (row for batch in batches for row in batch.to_pylist()),
        key=lambda r: r["order"],
    )
    batch_starts = range(0, len(rows), EXAMPLES_PER_STEP)
    minibatches = [
        _build_labelled_batch(tagger, rows[start : start + EXAMPLES_PER_STEP])
        for start in batch_starts
    ]
    semi_crf.fit(tagger.model, minibatches, epochs)
    (cells,) = np.nonzero(weights := tagger.model.weights.ravel())
    yield pa.record_batch({"cell": cells, "weight": weights[cells].astype(float)})


def _build_labelled_batch(tagger: Tagger, rows: list[dict]) -> semi_crf.LabelledBatch:
    tokens = tagger.tokens(pa.array([row["text"] for row in rows]))
    positions = np.flatnonzero(tokens.room)
    start_token_by_offset = dict(
        zip(tokens.starts[positions].tolist(), positions.tolist())
    )
    end_token_by_offset = dict(
        zip(tokens.ends[positions].tolist(), (positions + 1).tolist())
    )
    entities = set()
    for row, offset in zip(rows, tokens.text_starts.tolist()):
        for span in row["spans"] or ():
            if span and span["kind"] in KINDS and None not in span.values():
                start_token = start_token_by_offset.get(offset + span["start"])
                end_token = end_token_by_offset.get(offset + span["end"])
                max_length = min(tokens.room[start_token or 0], semi_crf.LONGEST_ENTITY)
                if (
                    start_token
                    and end_token
                    and 0 < end_token - start_token <= max_length
                ):
                    entities.add((start_token, end_token, KINDS.index(span["kind"])))
    starts, ends, kinds = np.array(sorted(entities), int).reshape(-1, 3).T
    labelled_kinds_mask = np.array([np.isin(KINDS, row["kinds"]) for row in rows])[
        tokens.owners
    ]
    gold_lattice = semi_crf.Lattice(starts, ends, np.eye(len(KINDS))[kinds])
    return semi_crf.LabelledBatch(tokens, gold_lattice, labelled_kinds_mask)
