"""Detect passwords, tokens and keys in text.

Three regex patterns match the common formats. Any other value in a credential context is scored
with `guess_cost`. Placeholders and prose are easy to guess and real secrets are not, which
distinguishes `pwd: k9#Vq2!xLm` from `the password is required`.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from changewright.llm.documents import doc_id, sanitize_text
from changewright.llm.guess_cost import GuessModel
from changewright.llm.workers import make_text_udf

PATTERN_KINDS = ("assign", "access", "hex")
CREDENTIAL = "credential"
KINDS = (*PATTERN_KINDS, CREDENTIAL)
MIN_GUESS_COST = 8.0
MIN_VALUE_LENGTH = 6

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_KEY_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}

_SECRET_NAME_PATTERN = r"pass(?:word|wd|phrase|code)|pwd|secret|token|credential|(?:api|access|auth|private)[ _-]?key"
_CREDENTIAL_CONTEXT_PATTERN = re.compile(
    rf"""(?:(?:{_SECRET_NAME_PATTERN})(?:[_-][a-z_-]{{1,20}}+|s)?["']?(?:[ \t]*+(?:=>|:=|[:=])|[ ]is:?(?=[ ]))
         |--(?:{_SECRET_NAME_PATTERN})(?=[ ])|\bbearer(?=[ ]))
        [ \t]*+(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"',;]++))
        |://[^\s:/@]++:([^\s/@]++)@""",
    re.IGNORECASE | re.ASCII | re.VERBOSE,
)
# Variables, template placeholders, function calls and URLs are references, not literal secrets.
_REFERENCE_PATTERN = re.compile(
    r"\$[{(]|\$[A-Z_]+$|\{\{|<.*>$|%[\w(]+[%)]|[A-Za-z_.]+[(\[]|\w+://"
)
# Text that does not match has no findings, and Arrow can rule it out much faster than Python.
_PREFILTER_PATTERN = (
    rf"(?i:{_SECRET_NAME_PATTERN}|bearer )|://[^\s:/@]+:|AKIA|[0-9a-f]{{24}}"
)

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, guess_cost: double>>"
)


def find_secrets(
    documents: DataFrame,
    words: Iterable[str] = (),
    min_guess_cost: float = MIN_GUESS_COST,
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, an array of (`kind`, `start`, `end`, `guess_cost`).

    - `assign`: a name such as password or token, `:` or `=`, and a value of six or more characters.
    - `access`: a cloud access key ID.
    - `hex`: 24 or more lowercase hex digits.
    - `credential`: any other value after such a name, in a URL or in a bearer header, that takes
      at least 10 ** `min_guess_cost` attempts to guess.

    `guess_cost` is the log10 of the estimated attempts for an `assign` or `credential` value.
    `words` is the guess model's dictionary, most frequent first. Offsets are in code points and
    `end` is exclusive. Spans of different kinds may overlap and are sorted by start, then kind.
    Null or empty text produces an empty array.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(GuessModel(words))
    scan_udf = make_text_udf(
        spark, partial(_scan_batch, model, min_guess_cost), _FINDINGS_SCHEMA
    )
    return documents.select(doc_id(), scan_udf(sanitize_text()).alias("secrets"))


def load_dictionary_words(tokenizer_path: str) -> list[str]:
    """Load whole words from a BPE vocabulary with an end-of-word suffix, in ID (frequency) order."""
    model = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))["model"]
    suffix = model["end_of_word_suffix"]
    tokens = sorted(model["vocab"], key=model["vocab"].get)
    words = (token.removesuffix(suffix) for token in tokens if token.endswith(suffix))
    return [
        word for word in words if len(word) > 1 and word.isascii() and word.isalpha()
    ]


def scan(
    text: str, model: GuessModel, min_guess_cost: float = MIN_GUESS_COST
) -> list[tuple]:
    findings = [
        ("assign", *match.span(), model.cost(match[1]))
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[1]) >= MIN_VALUE_LENGTH
    ]
    for kind, pattern in _KEY_PATTERNS.items():
        findings += [(kind, *match.span(), None) for match in pattern.finditer(text)]

    covered = bytearray(len(text))
    for _, start, end, _ in findings:
        covered[start:end] = b"\1" * (end - start)
    for start, end in _find_credential_spans(text):
        if (
            not all(covered[start:end])
            and (cost := model.cost(text[start:end])) >= min_guess_cost
        ):
            findings.append((CREDENTIAL, start, end, cost))
    return sorted(findings, key=lambda span: (span[1], KINDS.index(span[0])))


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _CREDENTIAL_CONTEXT_PATTERN.finditer(text):
        value = match[match.lastindex]
        start = match.start(match.lastindex)
        if match.lastindex == 3:
            # Unquoted values may include trailing punctuation from the surrounding sentence.
            value = value.rstrip(".)]}")
        if len(value) >= MIN_VALUE_LENGTH and not _REFERENCE_PATTERN.match(
            match[match.lastindex]
        ):
            yield start, start + len(value)


def _scan_batch(
    model: Broadcast, min_guess_cost: float, texts: pa.Array
) -> list[list[tuple]]:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        scan(texts[i].as_py(), model.value, min_guess_cost) if is_candidate else []
        for i, is_candidate in enumerate(candidate_mask)
    ]
