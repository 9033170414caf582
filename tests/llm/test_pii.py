"""Patterns, the CRF's arithmetic and its held-out accuracy. All personal data here is made up."""

import re
import time
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from changewright.llm import pii, queries, semi_crf
from changewright.llm.pii_examples import ExampleGenerator, generate_examples
from changewright.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from changewright.llm.pii_segments import Dictionary
from tests.llm import corpora, written_by_hand
from tests.llm.corpora import byte_tokenizer, documents, random_text
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def tagger(spark, data_root):
    corpus_df = queries.table(spark, str(data_root / "sf0.01"), "documents")
    return queries.train_pii_tagger(spark, corpus_df)


def scan(text, tagger):
    (spans,) = pii.scan(pa.array([text]), tagger)
    return [(kind, text[start:end]) for kind, start, end, _ in spans]


def precision_and_recall(tagger, examples):
    tagged = tagger.tag(pa.array([text for text, _ in examples]))
    expected = {(n, *span) for n, (_, spans) in enumerate(examples) for span in spans}
    predicted = {(n, *span) for n, spans in enumerate(tagged) for span in spans}
    return len(expected & predicted) / len(predicted), len(expected & predicted) / len(
        expected
    )


def plain_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_luhn_valid(digits):
        return (
            sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]


def test_patterns_match_reference_implementation():
    rng = Random(0)
    parts = [
        "a",
        "b.c",
        "@",
        "@",
        ".",
        ".",
        "_",
        "+1",
        " ",
        "-",
        "(",
        "0",
        "25",
        "256",
        "1.2",
        "é",
    ]
    parts += ["4111 1111 1111 1111", "٣"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(4000)]
    assert [pattern_spans(text) for text in texts] == list(map(plain_spans, texts))
    assert {span[0] for text in texts for span in plain_spans(text)} == set(
        PATTERN_KINDS
    )


def test_patterns_run_in_linear_time():
    assert pattern_spans("a" * 10**6 + " @" * 10**5 + "1" * 10**6 + ".1.1.1") == []


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [(0, 1), (0, 2), (1, 3), (2, 3), (0, 4), (3, 4), (4, 6)]
    scores = 2 * rng.normal(size=(len(spans), 2))
    potentials = {}
    lattice = semi_crf.Lattice(*np.transpose(spans), scores)
    for labels in product([None, 0, 1], repeat=len(spans)):
        segments = tuple((n, kind) for n, kind in enumerate(labels) if kind is not None)
        if all(
            spans[a][1] <= spans[b][0] for (a, _), (b, _) in zip(segments, segments[1:])
        ):
            potentials[segments] = np.exp(sum(scores[pair] for pair in segments))
    expected = np.zeros_like(scores)
    for segments, potential in potentials.items():
        for pair in segments:
            expected[pair] += potential / sum(potentials.values())
    best = max(potentials, key=potentials.get)
    assert semi_crf.decode_best_segments(lattice) == [
        (*spans[n], kind) for n, kind in best
    ]
    assert semi_crf.compute_marginals(lattice) == pytest.approx(expected)


def brute_force_labelling(text, tagger):
    """Return the best labelling of `text`, scoring all segments of up to 16 tokens without pruning."""
    tokens = tagger.tokens(pa.array([text]))
    weights = tagger.model.weights.astype(float)
    token_spans = [match.span() for match in re.finditer(r"[^\W_]+|\S", text)]
    positions = np.flatnonzero(tokens.room)
    assert list(zip(tokens.starts[positions], tokens.ends[positions])) == token_spans
    best = [(0.0, [])]
    for end in range(1, len(token_spans) + 1):
        best.append(best[-1])
        for start in range(max(end - 16, 0), end):
            segment = positions[start:end]
            parts = zip(tokens.token_features, (segment[:1], segment[1:], segment[-1:]))
            features = [template[part] for group, part in parts for template in group]
            features += tokens.span_features(segment[:1], segment[-1:] + 1)
            scores = sum(
                table[rows].sum(axis=0) for table, rows in zip(weights, features)
            )
            scores += np.dot(semi_crf.PRIORS, [1, len(segment) - 1, 1])
            if (total := best[start][0] + scores.max()) > best[end][0]:
                span = (
                    pii.KINDS[scores.argmax()],
                    token_spans[start][0],
                    token_spans[end - 1][1],
                )
                best[end] = (total, [*best[start][1], span])
    return best[-1][1]


@pytest.mark.parametrize("weights", ["trained", "random"])
def test_pruning_is_lossless_across_window_sizes(tagger, monkeypatch, weights):
    if weights == "random":
        values = np.random.default_rng(0).normal(0.3, size=tagger.model.weights.shape)
        values[-len(tagger.model.span_weights) :] /= 10
        tagger = pii.Tagger(
            Dictionary(), ["the", "at"], range(values.size), values.ravel()
        )
    texts = [
        text
        for text, _ in written_by_hand.parse_annotations(written_by_hand.SEEN_SENTENCES)
    ]
    texts += [
        "",
        " ",
        "7",
        "\n".join(texts[:9]),
        random_text(0, 60),
        "4111 1111 " * 12,
        "\U0001f600 é",
    ]
    expected = [brute_force_labelling(text, tagger) for text in texts]
    assert tagger.tag(pa.array(texts)) == expected and sum(map(len, expected)) > 15
    monkeypatch.setattr(semi_crf, "WINDOW_TOKENS", 7)
    assert tagger.tag(pa.array(texts)) == expected


def test_pruning_skips_most_segments_in_prose(tagger):
    tokens = tagger.tokens(pa.array([random_text(1, 5000)]))
    assert len(tagger.model.promising(tokens, 0, len(tokens.room)).starts) < 0.1 * len(
        tokens.room
    )


def test_precision_and_recall_on_held_out_sentences(tagger):
    dictionary = Dictionary.of_tokenizer(byte_tokenizer())
    examples = [
        ExampleGenerator(f"held out {n}", dictionary).example() for n in range(400)
    ]
    precision, recall = precision_and_recall(tagger, examples)
    assert precision > 0.95 and recall > 0.92


def test_precision_and_recall_on_handwritten_sentences(tagger):
    examples = written_by_hand.parse_annotations(written_by_hand.UNSEEN_SENTENCES)
    precision, recall = precision_and_recall(tagger, examples)
    assert precision > 0.8 and recall > 0.8


def test_tags_large_numeric_text_quickly_with_few_false_positives(tagger):
    rng, start_time = Random(0), time.process_time()
    numbers = " ".join(
        str(rng.randrange(10 ** rng.randint(1, 6))) for _ in range(230_000)
    )
    assert len(tagger.tag(pa.array([numbers]))[0]) < 20
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Please call (415) 555-0134 after six.", [("phone", "(415) 555-0134")]),
        (
            "write to ida.berg at example dot com today",
            [("email", "ida.berg at example dot com")],
        ),
        (
            "We met Dr. Ida Berg at 12 Elm Street.",
            [("address", "12 Elm Street"), ("person", "Ida Berg")],
        ),
        ("her SSN is 219-09-9999, sadly", [("ssn", "219-09-9999")]),
        (
            "from 10.1.2.35 4111111111111111 came",
            [("ip", "10.1.2.35"), ("card", "4111111111111111")],
        ),
        ("From: Ida Berg", [("person", "Ida Berg")]),
        ("DR. Ida Berg", [("person", "Ida Berg")]),
        ("Ida Berg was admitted", [("person", "Ida Berg")]),
        ("Dear Customer", []),
        ("Contact Support", []),
        ("In 1999 Wall Street crashed", []),
        ("Licensed under the Apache License, Version 2.0.", []),
        ("In 2019 sales rose 12% to $4,300.50 on 3 sites", []),
    ],
)
def test_detects_pii_missed_by_patterns_and_ignores_non_pii(tagger, text, expected):
    assert scan(text, tagger) == expected


def test_edge_case_rows(spark, tagger):
    long_text = corpora.LONG_TEXT + " \U0001f600 a@b.example"
    source_df = corpora.with_conflicting_columns(
        documents(spark, [*corpora.edge_case_rows(), (70, long_text)])
    )
    expected = [(doc_id, []) for doc_id, _ in corpora.edge_case_rows()]
    expected.append((70, [("email", len(long_text) - 11, len(long_text), True)]))
    assert to_multiset(pii.find_personal_data(source_df, tagger)) == to_multiset(
        expected
    )
    assert pii.find_personal_data(documents(spark, []), tagger).collect() == []


def test_untrained_tagger_returns_only_pattern_matches(spark):
    untrained_tagger = pii.train_tagger(generate_examples(spark, 0))
    assert scan("Dr. Ida Berg, a@b.example", untrained_tagger) == [
        ("email", "a@b.example")
    ]


def test_training_learns_custom_context_and_ignores_invalid_labels(spark):
    rows = [(f"{n} alias ka{n}x left", [("person", 10, 16)]) for n in range(100, 900)]
    invalid_spans = [
        None,
        ("person", None, 3),
        ("person", 1, 2),
        ("pet", 0, 3),
        ("person", 0, 99),
    ]
    rows += [
        (None, None),
        ("", []),
        ("abc", invalid_spans),
        ("a " * 40, [("person", 0, 79)]),
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    trained_tagger = pii.train_tagger(make_df(spark, rows, schema), shards=1)
    assert scan("12 alias zu9q left, zu9q", trained_tagger) == [("person", "zu9q")]


def test_label_with_patterns_limits_and_labels_passages(spark):
    rows = [
        (n, f"{random_text(n, 70)} at 10.0.0.{n}") for n in range(200)
    ] + corpora.edge_case_rows()
    source_df = corpora.with_conflicting_columns(documents(spark, rows))
    passages = pii.label_with_patterns(source_df, 40).collect()
    assert len(passages) == 40 and sum(bool(row.spans) for row in passages) > 15
    assert all(list(map(tuple, row.spans)) == plain_spans(row.text) for row in passages)
    assert pii.label_with_patterns(documents(spark, []), 40).collect() == []


def test_tagger_save_load_round_trip(spark, tagger, tmp_path):
    tagger.save(spark, str(tmp_path / "tagger.json"))
    loaded = pii.Tagger.load(spark, str(tmp_path / "tagger.json"))
    assert np.array_equal(loaded.model.weights, tagger.model.weights)
    assert scan(written_by_hand.SEEN_SENTENCES, loaded) == scan(
        written_by_hand.SEEN_SENTENCES, tagger
    )
