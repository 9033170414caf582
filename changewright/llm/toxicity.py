"""Toxicity scoring with a weighted lexicon, and lexicon training from labeled documents.

Texts and terms are normalized, then Aho-Corasick automata match all terms and exception phrases in
a single pass over each variant of a text (see `folding`). A text's density is its weighted match
count per 100 words. The score is the sigmoid of that density plus the lexicon's bias.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    split,
    when,
    xxhash64,
)

from changewright.llm.documents import (
    doc_id,
    restore,
    nest_original_columns,
    sanitize_text,
)
from changewright.llm.folding import (
    STEM_WILDCARD,
    PhraseMatcher,
    fold_text,
    extract_word_variants,
)
from changewright.llm.workers import make_text_udf, to_python_list
from changewright.plans.scratch import materialize

# Allowlist of benign phrases containing a word that is offensive in other contexts.
EXCEPTIONS = (
    "clown fish",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "keep it simple stupid",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)
# Added to every word count so that a single match cannot dominate the score of a very short text.
SMOOTHING_WORDS = 40

MAX_EXAMPLES = 30_000
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Minimum log-likelihood ratio for a term to become a candidate.
MIN_EVIDENCE = 4.0
TOLERANCE = 1e-5


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term ending in `*` matches any word with that prefix.

    Matches contained in one of the `exceptions` are ignored.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def densities(self, text: str) -> dict[int, float]:
        """Return matches per 100 words, keyed by the term's index in `weights`."""
        folded = fold_text(text)
        n_terms = len(self.weights)
        if not (matches := sorted(self._matcher.find(folded))):
            return {}
        exception_spans = [
            (start, end) for start, end, phrase_id in matches if phrase_id >= n_terms
        ]
        starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        counts = Counter(
            phrase_id
            for start, end, phrase_id in matches
            if max_ends[bisect_right(starts, start)] < end
        )
        smoothed_length = folded.count(b" ") - 1 + SMOOTHING_WORDS
        return {
            term_id: 100 * count / smoothed_length for term_id, count in counts.items()
        }

    def score(self, text: str) -> float:
        weighted_density = sum(
            self._weights[term_id] * density
            for term_id, density in self.densities(text).items()
        )
        return float(_sigmoid(self.bias + weighted_density))

    @cached_property
    def _weights(self) -> list[float]:
        return list(self.weights.values())

    @cached_property
    def _matcher(self) -> PhraseMatcher:
        return PhraseMatcher([*self.weights, *self.exceptions])


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return `doc_id` and a toxicity `score` between 0 and 1 for each row, based only on its text.

    Null and empty texts score the same as a text with no matches.
    """
    return documents.select(doc_id(), _score_column(documents, lexicon).alias("score"))


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring below `threshold`, preserving all input columns."""
    scored_df = nest_original_columns(
        documents, score=_score_column(documents, lexicon)
    )
    return restore(scored_df.filter(col("score") < threshold))


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    exceptions: Iterable[str] = EXCEPTIONS,
) -> Lexicon:
    """Learn terms and weights from the documents that `labels` marks as `toxic` (1) or not (0).

    Samples up to `max_examples` documents by hash. Spark selects all words and stems strongly
    associated with toxic texts, and a logistic regression with non-negative weights is fitted to
    their densities. Null labels are ignored, texts are deduplicated, and conflicting labels
    resolve to toxic. If no discriminative term is found, every text scores below 0.5.
    """
    spark = documents.sparkSession
    exceptions = tuple(exceptions)
    examples_df = _sample_training_examples(documents, labels, max_examples)
    evidence = _select_discriminative_terms(examples_df)
    if not evidence:
        return Lexicon({}, exceptions=exceptions)

    broadcast_lexicon = spark.sparkContext.broadcast(
        Lexicon(evidence, exceptions=exceptions)
    )
    density_udf = make_text_udf(
        spark, partial(_compute_term_densities, broadcast_lexicon), "map<int, double>"
    )
    densities_df = examples_df.select(
        "key", "toxic", density_udf(col("text")).alias("densities")
    )
    table = densities_df.toArrow().sort_by("key")
    densities = table["densities"].combine_chunks()
    weights, bias = _fit_logistic_regression(
        rows=np.repeat(np.arange(len(table)), np.diff(densities.offsets)),
        terms=densities.keys.to_numpy(),
        values=densities.items.to_numpy(),
        toxic=table["toxic"].to_numpy(),
        evidence=np.array(list(evidence.values())),
    )
    positive_weights = {
        term: weight for term, weight in zip(evidence, weights.tolist()) if weight > 0
    }
    return Lexicon(positive_weights, bias, exceptions)


def _sigmoid(value: float | np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * value))


def _score_column(documents: DataFrame, lexicon: Lexicon) -> Column:
    spark = documents.sparkSession
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)
    return make_text_udf(spark, partial(_score_texts, broadcast_lexicon), "double")(
        sanitize_text()
    )


def _score_texts(lexicon: Broadcast, texts: pa.Array) -> list[float]:
    return list(map(lexicon.value.score, to_python_list(texts)))


def _compute_term_densities(
    lexicon: Broadcast, texts: pa.Array
) -> list[list[tuple[int, float]]]:
    return [
        list(lexicon.value.densities(text).items()) for text in to_python_list(texts)
    ]


def _extract_vocabularies(texts: pa.Array) -> list[str]:
    return [
        b" ".join(extract_word_variants(fold_text(text))).decode()
        for text in to_python_list(texts)
    ]


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` distinct texts with their `toxic` label."""
    sampled_labels_df = (
        labels.select(
            doc_id(), (col("toxic").cast("int") > 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labeled_df = documents.select(doc_id(), sanitize_text().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    distinct_docs_df = labeled_df.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"), F.max("text").alias("text")
    )
    distinct_texts_df = distinct_docs_df.groupBy("text").agg(
        F.max("toxic").alias("toxic")
    )
    return materialize(
        distinct_texts_df.withColumn("key", xxhash64("text")), "examples"
    )


def _select_discriminative_terms(examples_df: DataFrame) -> dict[str, float]:
    """Return the words and stems found mostly in toxic texts, with their log-likelihood ratios."""
    vocabulary_udf = make_text_udf(
        examples_df.sparkSession, _extract_vocabularies, "string"
    )
    word_counts_df = (
        examples_df.select("toxic", vocabulary_udf(col("text")).alias("words"))
        .select("toxic", explode(split("words", " ")).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
    )
    word_counts_df = materialize(word_counts_df.filter(col("term") != ""), "words")
    toxic_total, overall_total = word_counts_df.agg(
        F.sum("toxic"), F.sum("texts")
    ).first()
    if not toxic_total or toxic_total == overall_total:
        return {}

    stem_counts_df = (
        word_counts_df.withColumn("length", explode(lit(list(STEM_LENGTHS))))
        .filter(length("term") >= col("length"))
        .groupBy(concat(left("term", "length"), lit(STEM_WILDCARD)).alias("term"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("texts").alias("texts"),
            count_if(col("toxic") > 0).alias("forms"),
        )
        .filter(col("forms") > 1)
        .drop("forms")
    )

    def llr_component(observed: Column, expected_rate: float) -> Column:
        expected = col("texts") * expected_rate
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    base_rate = toxic_total / overall_total
    toxic_count = col("toxic")
    llr = llr_component(toxic_count, base_rate) + llr_component(
        col("texts") - toxic_count, 1 - base_rate
    )
    selected_terms_df = (
        word_counts_df.unionByName(stem_counts_df)
        .filter((toxic_count > 1) & (toxic_count > col("texts") * max(base_rate, 0.5)))
        .select("term", llr.alias("evidence"))
        .filter(col("evidence") >= MIN_EVIDENCE)
    )
    return dict(sorted(selected_terms_df.collect()))


def _fit_logistic_regression(
    rows: np.ndarray,
    terms: np.ndarray,
    values: np.ndarray,
    toxic: np.ndarray,
    evidence: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to a sparse density matrix by accelerated projected gradient descent.

    Each weight's prior variance is its term's `evidence`, so spurious terms stay near zero.
    """
    bias_index = len(evidence)
    rows = np.append(rows, np.arange(len(toxic)))
    terms = np.append(terms, np.full(len(toxic), bias_index))
    values = np.append(values, np.ones(len(toxic)))
    l2_penalty = np.append(1 / evidence, 0.01)
    curvature = (
        np.bincount(terms, values * np.bincount(rows, values)[rows]) / 4 + l2_penalty
    )

    weights = lookahead = np.zeros(bias_index + 1)
    momentum_steps = 0
    while True:
        residuals = _sigmoid(np.bincount(rows, values * lookahead[terms])) - toxic
        gradient = np.bincount(terms, values * residuals[rows]) + l2_penalty * lookahead
        new_weights = lookahead - gradient / curvature
        new_weights[:bias_index] = np.maximum(new_weights[:bias_index], 0)
        if np.abs(new_weights - lookahead).max() < TOLERANCE:
            return new_weights[:bias_index], float(new_weights[bias_index])
        momentum_steps = (
            0 if gradient @ (new_weights - weights) > 0 else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)
