"""Test sketch-based leak detection against brute-force pairwise containment."""

import unicodedata
from fractions import Fraction
from functools import cache, partial
from random import Random

import pytest

from changewright.llm.decontamination import drop_contaminated, find_leaks
from changewright.plans import scratch
from tests.llm import corpora
from tests.llm.corpora import documents, random_text
from tests.support import to_multiset, make_df, physical_plan

BENCHMARK_ITEMS = [(n, random_text(f"item {n}", 6 + n * n)) for n in range(14)]


def benchmark(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


@cache
def spaced(character):
    scripts = (
        "CJK",
        "HIRAGANA",
        "KATAKANA",
        "THAI",
        "LAO",
        "TIBETAN",
        "MYANMAR",
        "KHMER",
    )
    if not character.isalnum():
        return " "
    return (
        f" {character} "
        if unicodedata.name(character).startswith(scripts)
        else character
    )


def tokenize_words(text):
    return (
        "".join(map(spaced, unicodedata.normalize("NFKC", text or "")))
        .casefold()
        .split()
    )


def phrases(words, length):
    return {" ".join(words[i : i + length]) for i in range(len(words) - length + 1)}


def brute_force_leaks(rows, items, threshold):
    tokenized = [
        (item, words, min(len(words), 5))
        for item, t in set(items)
        if (words := tokenize_words(t))
    ]
    item_ngrams = [
        (item, phrases(words, length), length) for item, words, length in tokenized
    ]
    for doc_id, text in rows:
        doc_ngrams = cache(partial(phrases, tokenize_words(text)))
        scores = (
            (item, Fraction(len(ngrams & doc_ngrams(n)), len(ngrams)))
            for item, ngrams, n in item_ngrams
        )
        yield doc_id, [
            (item, float(containment))
            for item, containment in scores
            if containment >= Fraction(str(threshold))
        ]


def leaks_to_multiset(rows):
    return to_multiset((doc_id, frozenset(map(tuple, leaks))) for doc_id, leaks in rows)


def make_contaminated_rows():
    """Return documents that embed truncated, edited, uppercased or split benchmark items."""
    rng, rows = Random(1), []
    for doc_id in range(400):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        words = words[: rng.randint(len(words) * 2 // 3, len(words))]
        words[rng.randrange(len(words))] += rng.choice(
            ["", "", "x", " " + random_text(-doc_id, 90)]
        )
        passage = rng.choice([str, str.upper])(
            rng.choice([" ", " ", " - "]).join(words)
        )
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, doc_id % 90)} {passage} {random_text(doc_id / 2, 9)}",
            )
        )
    return rows


@pytest.mark.parametrize(
    ("threshold", "block_bytes"), [(0.8, 10**6), (0.5, 10**6), (1.0, 4000)]
)
def test_leaks_match_brute_force(spark, threshold, block_bytes):
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[3],
        (70, BENCHMARK_ITEMS[4][1]),
        (71, None),
        (72, "?!"),
        (None, "two words"),
    ]
    rows = [
        *make_contaminated_rows(),
        *corpora.edge_case_rows(),
        (999, f"{corpora.LONG_TEXT} {BENCHMARK_ITEMS[2][1]}"),
    ]
    leaks_df = find_leaks(
        documents(spark, rows), benchmark(spark, items), threshold, 5, block_bytes
    )
    expected = list(brute_force_leaks(rows, items, threshold))
    assert 10 < sum(bool(leaks) for _, leaks in expected) < 400
    assert leaks_to_multiset(leaks_df.collect()) == leaks_to_multiset(expected)


def test_finds_short_and_unsegmented_items_in_long_documents(spark):
    chinese = "床前明月光疑是地上霜举头望明月低头思故乡是谁写的诗句呢"
    thai = "ใครเป็นคนเขียนหนังสือเล่มนี้"
    items = list(
        enumerate(
            ["Who wrote Moby Dick?", "moby dick", "Ishmael", chinese, thai, "東京"]
        )
    )
    quotes = [
        "WHO wrote 'Moby-Dick'",
        "who read moby dick",
        "moby, or dick",
        "Call me Ishmael.",
    ]
    quotes += [
        f"他问{chinese}我不知道",
        chinese[:-2] + "啊",
        chinese[:12],
        f"เขา{thai}นะ",
        "で東京に",
    ]
    rows = [
        (n, f"{random_text(n, 300)} {quote} {random_text(-n, 300)}")
        for n, quote in enumerate(quotes)
    ]
    rows += [(20, "who wrote moby"), (21, "dick"), (22, "ishmael")]
    actual = find_leaks(documents(spark, rows), benchmark(spark, items)).collect()
    assert leaks_to_multiset(actual) == leaks_to_multiset(
        brute_force_leaks(rows, items, 0.8)
    )
    assert {n: [leak.item_id for leak in leaks] for n, leaks in actual if leaks} == {
        0: [0, 1],
        1: [1],
        3: [2],
        4: [3],
        5: [3],
        7: [4],
        8: [5],
        22: [2],
    }


def test_multi_block_search_materializes_matches_but_not_corpus(
    spark, split_hot_keys, monkeypatch
):
    rows = (
        [(n, random_text(n, 50)) for n in range(200)]
        + [(None, BENCHMARK_ITEMS[9][1])] * 100
        + BENCHMARK_ITEMS
    )
    source_df = corpora.with_conflicting_columns(documents(spark, rows))
    written_columns = set()
    original_write = scratch._write_scratch
    monkeypatch.setattr(
        scratch,
        "_write_scratch",
        lambda *args: written_columns.update(args[0].columns) or original_write(*args),
    )
    clean_df = drop_contaminated(
        source_df, benchmark(spark, BENCHMARK_ITEMS), block_bytes=6000
    )
    corpora.assert_columns_preserved(clean_df, source_df)
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(rows[:200])
    assert "digest" in written_columns and not written_columns & {"text", "original"}


def test_word_hash_collisions_do_not_cause_false_positives(spark):
    item, colliding_text = (
        f"a b c d 12345678{middle}12345678" for middle in ("left", "lift")
    )
    leaks_df = find_leaks(
        documents(spark, [(1, item), (2, colliding_text)]),
        benchmark(spark, [(7, item)]),
    )
    assert leaks_to_multiset(leaks_df.collect()) == leaks_to_multiset(
        [(1, [(7, 1.0)]), (2, [])]
    )


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    rows = [
        (1, f"see {BENCHMARK_ITEMS[5][1]}"),
        (2, random_text(2, 50)),
        (2, random_text(2, 50)),
        (None, None),
    ]
    source_df = corpora.with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string")
    )
    clean_df = drop_contaminated(source_df, benchmark(spark, BENCHMARK_ITEMS))
    corpora.assert_columns_preserved(clean_df, source_df)
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(rows[1:])
    assert "Exchange" not in physical_plan(clean_df)


def test_empty_corpus_or_benchmark(spark):
    assert (
        find_leaks(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)).collect()
        == []
    )
    assert to_multiset(
        find_leaks(documents(spark, BENCHMARK_ITEMS[:1]), benchmark(spark, []))
    ) == to_multiset([(0, [])])
