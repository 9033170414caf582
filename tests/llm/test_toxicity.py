"""Tests for normalization, matching and lexicon learning. Insults and obfuscations are synthetic."""

import math
import re
from itertools import product
from random import Random

import pytest

from changewright.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from tests.llm import corpora
from tests.llm.corpora import documents, random_text
from tests.support import to_multiset, make_df

LEXICON = Lexicon({"idiot": 4.0, "trash": 3.0, "shut up": 2.0, "clown*": 1.0})
LABEL_SCHEMA = "doc_id bigint, toxic int"


def reference_score(text, lexicon):
    """Score text with a literal and a leetspeak regex per term. Does not handle homoglyphs."""
    words = re.findall(r"(?:[^\W_]|[@$!])+", text.lower())
    normalized = " ".join(words)
    letter_pattern = r"[^\W\d]"
    leet_chars = {
        "a": "4@",
        "b": "8",
        "e": "3",
        "g": "9",
        "i": "1!",
        "l": "1",
        "o": "0",
        "s": "5$",
    }
    leet_chars["t"] = "7"

    def find_spans(term):
        parts = term.rstrip("*").split()
        end_boundary = "" if "*" in term else f"(?!{letter_pattern})"
        leet_pattern = " ".join(
            "".join(f"[{c}{leet_chars.get(c, '')}]" for c in part) for part in parts
        )
        return {
            match.span(1)
            for pattern in ("[ 0-9@$!]+".join(parts), leet_pattern)
            for match in re.finditer(
                f"(?<!{letter_pattern})(?=({pattern}){end_boundary})", normalized
            )
            if pattern != leet_pattern
            or all(re.search(letter_pattern, part) for part in match[1].split())
        }

    exception_spans = [
        span for phrase in lexicon.exceptions for span in find_spans(phrase)
    ]
    total_weight = sum(
        weight
        for term, weight in lexicon.weights.items()
        for start, end in find_spans(term)
        if not any(
            outer_start <= start and end <= outer_end
            for outer_start, outer_end in exception_spans
        )
    )
    return 1 / (1 + math.exp(-lexicon.bias - 100 * total_weight / (len(words) + 40)))


def find_matched_terms(text, *terms):
    """Return the matched terms, once per match. Only valid for texts of a few words."""
    densities = Lexicon(dict.fromkeys(terms, 1.0)).densities(text)
    return [
        terms[n] for n in sorted(densities) for _ in range(round(densities[n] / 2.3))
    ]


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT",
        "1d10t",
        "!d!ot!",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200bio\xadt",
        "“𝐢𝐝𝐢𝐨𝐭”",
        "i\u0336diot",
    ]
    + ["@idiot", "idiot1", "idiot!you", "@1d10t2", "so!1diot"],
)
def test_obfuscated_word_matches_exactly_once(disguise):
    assert find_matched_terms(f"you {disguise}.", "idiot") == ["idiot"]


def test_only_leetspeak_characters_are_ambiguous():
    assert find_matched_terms("hell ldlot", "heil", "idiot") == []
    assert find_matched_terms("he1l c1own!", "heil", "hell", "clown") == [
        "heil",
        "hell",
        "clown",
    ]


def test_normalization_preserves_numbers_and_accents():
    assert find_matched_terms("455 $5 été", "ass", "ss", "ete", "été", "455") == [
        "été",
        "455",
    ]


def test_matches_whole_words_stems_and_phrases_but_not_exceptions():
    terms = list(LEXICON.weights)
    assert find_matched_terms("idiot idiot, idiotic trashy", *terms) == ["idiot"] * 2
    assert find_matched_terms("Shut!\n up, clowns and unclowns", *terms) == [
        "shut up",
        "clown*",
    ]
    assert find_matched_terms(
        "trash the tr4sh can; trash cannot. Idiot-proof clown fish", *terms
    ) == ["trash", "trash"]


def test_scores_match_regex_reference():
    rng = Random(0)
    lexicon = Lexicon({**LEXICON.weights, "ass": 0.5, "heil": 0.25, "up": 0.1})
    parts = "idiot 1d10t Trash tr4$h can c4n shut 5hu7 up c1own fish a55 455 hell he1l é s".split()
    parts += [" "] * 12 + [*"!@$12,\n"]
    for text in ("".join(rng.choices(parts, k=20)) for _ in range(3000)):
        assert lexicon.score(text) == pytest.approx(
            reference_score(text, lexicon)
        ), text


def test_score_is_normalized_by_text_length():
    short_score, long_score = (
        LEXICON.score(f"idiot {random_text(0, n)}") for n in (5, 5000)
    )
    assert short_score > 0.9 and LEXICON.score("") < long_score < 0.05


def test_edge_case_rows_are_scored_by_text_only(spark):
    rows = [
        *corpora.edge_case_rows(),
        (70, "you 1diot"),
        (71, corpora.LONG_TEXT + " trash" * 9000),
    ]
    source_df = corpora.with_conflicting_columns(documents(spark, rows))
    expected_scores = [
        (doc_id, reference_score(text or "", LEXICON)) for doc_id, text in rows
    ]
    assert to_multiset(score_toxicity(source_df, LEXICON)) == to_multiset(
        expected_scores
    )
    filtered_df = drop_toxic(source_df, LEXICON)
    corpora.assert_columns_preserved(filtered_df, source_df)
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(rows[:-2])
    assert score_toxicity(documents(spark, []), LEXICON).collect() == []


def test_learned_lexicon_generalizes_to_held_out_documents(spark):
    rng, rows, labels = Random(0), [], []
    insults = ["grumph", "snarkle", *(f"blarg{suffix}" for suffix in corpora.SYLLABLES)]
    for doc_id in range(900):
        words = random_text(doc_id, rng.randint(20, 400)).split()
        if is_toxic := doc_id % 7 == 0:
            for _ in range(2 + len(words) // 50):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic)))
    edge_case_labels = [(None, 1), (1, None), (0, 0), (5000, 1)]
    train_labels_df = make_df(spark, labels[:600] + edge_case_labels, LABEL_SCHEMA)
    lexicon = learn_lexicon(
        documents(spark, rows + rows[:9] + [(1, None)]),
        train_labels_df,
        max_examples=500,
    )
    misclassified = [
        n for n in range(600, 900) if (lexicon.score(rows[n][1]) >= 0.5) != labels[n][1]
    ]
    assert len(misclassified) <= 3
    assert lexicon.score("bl4rgnew GRUMPH") > 0.5 > lexicon.score("")


def test_learns_all_discriminative_terms(spark):
    insults = ["".join(letters) for letters in product("bcdfghjkmnpqrs", repeat=3)]
    rows = [
        (n, " ".join(insults[n % 50 :: 50]) + " ka" * (n // 50)) for n in range(250)
    ]
    rows += [(n, random_text(n, 300)) for n in range(250, 600)]
    labels_df = make_df(spark, [(n, int(n < 250)) for n, _ in rows], LABEL_SCHEMA)
    assert set(learn_lexicon(documents(spark, rows), labels_df).weights) == set(insults)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 0), (2, 0)]])
def test_empty_or_single_class_labels_yield_empty_lexicon(spark, labels):
    lexicon = learn_lexicon(
        documents(spark, [(1, "a b"), (2, "a c")]), make_df(spark, labels, LABEL_SCHEMA)
    )
    assert lexicon.weights == {} and lexicon.score("a b") < 0.5
