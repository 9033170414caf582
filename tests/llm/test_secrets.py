"""Tests for secret patterns and guess cost estimation. All credentials are synthetic."""

import re
import time
from functools import cache
from itertools import pairwise, product
from math import comb, inf, log10
from random import Random

import pytest

from changewright.llm.guess_cost import COMMON_PASSWORDS, GuessModel
from changewright.llm.repeats import find_maximal_repeats
from changewright.llm.secret_scan import load_dictionary_words, find_secrets, scan
from tests.llm import corpora
from tests.llm.corpora import documents, word_tokenizer
from tests.support import generate_all_strings, to_multiset

WORDS = [
    "correct",
    "horse",
    "required",
    "battery",
    "antidisestablishmentarianism",
    "lil",
]
MODEL = GuessModel(WORDS)
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_pattern_spans_match_reference_regexes(spark):
    rng = Random(0)
    parts = [
        "password",
        "API_KEY",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "abc12",
    ]
    parts += ["AKIA", "Z0Z0Z0Z0", "0123456789ab", "\U0001f600", "\n"]
    rows = [
        (n, "".join(rng.choices(parts, k=40))) for n in range(100, 1100)
    ] + corpora.edge_case_rows()
    results = find_secrets(
        corpora.with_conflicting_columns(documents(spark, rows))
    ).collect()
    pattern_spans = [
        (n, tuple(s[:3] for s in spans if s.kind != "credential"))
        for n, spans in results
    ]
    assert to_multiset(pattern_spans) == to_multiset(
        (n, plain_spans(text or "")) for n, text in rows
    )
    assert {span[0] for _, spans in pattern_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert find_secrets(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("C0rrectHorse", ["word", "word"]),
        ("esroh1987", ["word", "date"]),
        ("24.12.1987", ["date"]),
        ("xyxyxyxyxy", ["brute force", "repeat"]),
        ("ehorsehorse", ["brute force", "word", "repeat"]),
        ("Antidisestablishmentarianism", ["word"]),
        ("zxcvbn", ["walk"]),
        ("hijklmnop", ["sequence"]),
        ("horse#K7~xP", ["word", "brute force"]),
        ("", []),
    ],
)
def test_split_returns_min_cost_segmentation(value, kinds):
    assert [segment.kind for segment in MODEL.split(value)] == kinds


def is_periodic(text, period):
    return len(text) >= 2 * period and text[period:] == text[:-period]


def test_maximal_repeats_match_brute_force():
    for text in generate_all_strings("ab", 11):
        expected = {}
        for start, end, period in product(range(len(text) + 1), repeat=3):
            extended_spans = [(start - 1, end)] * (start > 0) + [(start, end + 1)] * (
                end < len(text)
            )
            if period and is_periodic(text[start:end], period):
                if not any(is_periodic(text[a:b], period) for a, b in extended_spans):
                    expected.setdefault((start, end), period)
        assert to_multiset(find_maximal_repeats(text)) == to_multiset(
            (*span, p) for span, p in expected.items()
        )


@cache
def all_dates():
    def number_strings(max_value):
        return {
            fmt % number for number in range(1, max_value + 1) for fmt in ("%d", "%02d")
        }

    years = set(map(str, range(1900, 2040)))
    short_years = {f"{n:02d}" for n in range(100)}
    field_orders = [
        (years, number_strings(12), number_strings(31)),
        (number_strings(31), number_strings(12), years | short_years),
        (number_strings(12), number_strings(31), years | short_years),
    ]
    guesses_by_date = {
        separator.join(parts): 140 * 365 * (4 if separator else 1)
        for field_order in field_orders
        for parts in product(*field_order)
        for separator in ("", ".")
    }
    return guesses_by_date | dict.fromkeys(years, 140)


def count_guesses_by_pattern(segment):
    """Yield the guess count for each pattern that matches the entire segment."""
    charset_sizes = (
        100 if c > "~" else 10 if c.isdigit() else 26 if c.isalpha() else 33
        for c in segment
    )
    yield 10 ** sum(map(log10, charset_sizes))
    yield all_dates().get(segment, inf)

    lower = segment.lower()
    upper_count = sum(map(str.isupper, segment))
    is_common_casing = segment.isupper() or (upper_count == 1 and segment[0].isupper())
    case_variants = (
        2 if is_common_casing else comb(sum(map(str.isalpha, segment)), upper_count)
    )
    leet_decoded = lower.translate(str.maketrans("03457@$!", "oeastasi"))
    for rank, word in enumerate([*COMMON_PASSWORDS, *WORDS], start=2):
        if word in (
            lower,
            lower[::-1],
            leet_decoded.replace("1", "i"),
            leet_decoded.replace("1", "l"),
        ):
            yield rank * case_variants * (1 if word == lower else 4)

    keyboard_rows = ["1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"]
    key_positions = {
        key: complex(x + y / 2, y)
        for y, row in enumerate(keyboard_rows)
        for x, key in enumerate(row)
    }
    positions = [
        key_positions.get(key, complex(inf)) for key in lower.replace("#", "3")
    ]
    keyboard_steps = [b - a for a, b in pairwise(positions)]
    codepoint_steps = (
        [ord(b) - ord(a) for a, b in pairwise(segment)] if segment.isalnum() else []
    )
    for steps, branching_factor in ((keyboard_steps, 12), (codepoint_steps, 4)):
        if len(steps) > 1 and all(0 < abs(step) < 1.2 for step in steps):
            yield 45 * len(segment) * branching_factor ** (
                1 + sum(a != b for a, b in pairwise(steps))
            )


def brute_force_min_guesses(value):
    @cache
    def min_prefix_cost(end):
        costs = [log10(min(count_guesses_by_pattern(value[:end])))]
        for split_at in range(1, end):
            costs.append(
                min_prefix_cost(split_at)
                + 0.5
                + log10(min(count_guesses_by_pattern(value[split_at:end])))
            )
            costs += [
                min_prefix_cost(split_at) + log10((end - start) / (split_at - start))
                for start in range(split_at)
                if any(
                    is_periodic(value[start:end], period)
                    for period in range(1, split_at - start + 1)
                )
            ]
        return min(costs)

    return min_prefix_cost(len(value))


@pytest.mark.parametrize("seed", range(30))
def test_cost_matches_brute_force_minimum(seed):
    rng = Random(seed)
    parts = "horse H0rse esroh 1i1 1999 2.3.04 asdf wsxcde ewq aaa 345 mlk Z # é 7 20".split()
    for _ in range(8):
        units = ("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(3))
        repeats = ((unit * rng.randint(1, 3))[rng.randint(0, 1) :] for unit in units)
        value = "".join(repeats)[:36] + "x"
        assert MODEL.cost(value) == pytest.approx(brute_force_min_guesses(value)), value


@pytest.mark.parametrize(
    "unit", ["xxq#", "qxx#", "k9#Vq2!xLm7$w", Random(0).randbytes(400).hex()]
)
def test_repeat_cost_is_unit_cost_plus_log_count(unit):
    assert MODEL.cost(unit * 8) == pytest.approx(MODEL.cost(unit) + log10(8))


def test_long_repetitive_values_run_in_subquadratic_time():
    previous_word, fibonacci_word = "a", "as"
    while len(fibonacci_word) < 70_000:
        previous_word, fibonacci_word = fibonacci_word, fibonacci_word + previous_word
    start_time = time.process_time()
    assert MODEL.cost("a" * 100_000) == pytest.approx(log10(26) + 5)
    assert MODEL.cost(("a" * 30_000 + "k") * 3) < 10 and MODEL.cost(fibonacci_word) < 30
    assert time.process_time() - start_time < 60


@pytest.mark.parametrize(
    ("text", "secret"),
    [
        ("pwd: k9#Vq2!xLm.", "k9#Vq2!xLm"),
        ("the passphrase is 'vB7 qp!w zK3'", "vB7 qp!w zK3"),
        ("postgres://app:r8Kq!zW2pL@db/x", "r8Kq!zW2pL"),
        ("Authorization: Bearer eyJx9.Qk2LmZ7", "eyJx9.Qk2LmZ7"),
        ("run --password j4$Lq9vXw2 now", "j4$Lq9vXw2"),
        ('SECRET_ACCESS_KEY="wJ8r/K7mD+bPx"', "wJ8r/K7mD+bPx"),
        ("the password is required", None),
        ("pwd: changeme123", None),
        ("pwd = xxxxxxxxxxxxxxxx", None),
        ("pwd: qwertyuiop", None),
        ("pwd: ${DB_PASS_Q7} pwd=os.environ['Q7'] pwd: <your-Q7-value>", None),
        ("k9#Vq2!xLm stands in no context", None),
    ],
)
def test_flags_only_hard_to_guess_values_in_credential_context(text, secret):
    credentials = [
        text[start:end]
        for kind, start, end, _ in scan(text, MODEL)
        if kind == "credential"
    ]
    assert credentials == ([secret] if secret else [])


def test_reports_weak_assignments_and_scores_long_values():
    assert [span[:3] for span in scan("password=changeme", MODEL)] == [
        ("assign", 0, 17)
    ]
    value = Random(0).randbytes(5000).hex().upper()
    assert scan(f"token={value}", MODEL)[0][3] > 5000


def test_dictionary_lists_common_words_first():
    words = load_dictionary_words(word_tokenizer())
    assert words.index("the") < words.index("horse") and len(words) > 20_000
