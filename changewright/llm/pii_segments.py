"""Tokenize texts and extract the features that `semi_crf` uses to score token spans.

A token is a run of alphanumeric characters, or any other single non-whitespace character. This
module does not filter PII candidates; classification is left entirely to the model weights.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changewright.llm.semi_crf import FEATURES_PER_TEMPLATE, FeatureTemplates
from changewright.llm.workers import unflatten_bytes, flatten_to_bytes

N_TOKEN_TEMPLATES, N_SPAN_TEMPLATES = 18, 5
# Number of context tokens on each side of a span used for feature extraction.
CONTEXT_WINDOW = 2
# Common given names from several languages.
GIVEN_NAMES = """
    adam ahmed aisha alan alex alexander ali alice amanda amy ana andrea andreas andrew angela ann
    anna anne anthony antonio barbara ben benjamin brian carlos carmen carol catherine charles
    charlotte chris christine christopher claire claudia daniel david deborah diego dmitri donald
    edward elena elizabeth emily emma eric eva fatima francesco francisco gary george giovanni
    hannah hans helen henry hiroshi ian isabel ivan jacob jacques james jan jane jason javier jean
    jeffrey jennifer jessica john jonathan jorge jose joseph joshua juan julia julie karen karl kate
    kenneth kevin klaus lars laura linda lisa luca lucas lucy luis manuel marco margaret maria marie
    mario martin mary matthew mehmet melissa michael michel michelle miguel mohammed monica nancy
    natalia nicholas nicolas nicole nina olga oliver olivia omar pablo patricia patrick paul pedro
    peter philip pierre priya rachel rahul rebecca richard robert ruth ryan sam samuel sandra sara
    sarah scott sergei simon sofia sophie stefan stephanie stephen steven susan thomas timothy tom
    ursula victor wei william wolfgang yuki
""".split()

_UNKNOWN, _ORDINARY, _PROPER, _GIVEN = range(4)
_SPACE, _SIGN, _WORD = range(3)
_TOUCHING, _AFTER_SPACE, _AFTER_LINE = range(3)
_PUNCTUATION = "@.,-+()[]:;/_'\"#$%=<>|&"
_MAX_NUMBER_LENGTH = 20

# Token shape IDs, in order: padding; words by case and class; single letters; mixed alphanumerics;
# numbers by length, with a separate shape for 256-999 (invalid IP octets); symbols.
_WORDS = 1
_LETTERS = 17
_MIXED = 19
_NO_OCTET = 22
_ANY_SIGN = 23 + _MAX_NUMBER_LENGTH
_N_SHAPES = _ANY_SIGN + 1 + len(_PUNCTUATION)
# Maps each shape to a coarse shape that ignores word class and exact number length.
_COARSE_SHAPES = np.array(
    [
        0,
        *np.repeat(range(_WORDS, _LETTERS, 4), 4),
        _WORDS,
        _LETTERS + 1,
        *[_MIXED] * 3,
        _NO_OCTET,
    ]
    + [_NO_OCTET + (length <= 3) for length in range(1, _MAX_NUMBER_LENGTH + 1)]
    + list(range(_ANY_SIGN, _N_SHAPES))
)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Dictionary:
    """A lexicon of common words (`ordinary`) and proper nouns (`proper`), fixed before training."""

    ordinary: tuple[str, ...] = ()
    proper: tuple[str, ...] = ()

    @staticmethod
    def of_tokenizer(tokenizer_path: str) -> Dictionary:
        """Build a dictionary from the vocabulary of a byte-level BPE tokenizer.

        Token IDs are ordered by frequency, so the lowest ID gives a word's most common casing.
        """
        vocab = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))["model"][
            "vocab"
        ]
        preferred_casing: dict[str, str] = {}
        for token in sorted(vocab, key=vocab.get):
            if (
                token[0] == "Ġ"
                and len(word := token[1:]) > 1
                and word.isascii()
                and word.isalpha()
            ):
                preferred_casing.setdefault(word.lower(), word)
        return Dictionary(
            ordinary=tuple(
                word for word, cased in preferred_casing.items() if cased.islower()
            ),
            proper=tuple(
                word for word, cased in preferred_casing.items() if cased.istitle()
            ),
        )

    def classes_of(self, words: pa.Array) -> np.ndarray:
        vocab, classes = self._listing
        return classes[_lookup_positions(words, vocab)]

    @cached_property
    def _listing(self) -> tuple[pa.Array, np.ndarray]:
        words_by_class = {
            _GIVEN: GIVEN_NAMES,
            _ORDINARY: self.ordinary,
            _PROPER: self.proper,
        }
        vocab = pa.array(
            [word for words in words_by_class.values() for word in words],
            pa.large_string(),
        )
        return vocab, np.repeat(
            [_UNKNOWN, *words_by_class], [1, *map(len, words_by_class.values())]
        )


class Tokens:
    """The concatenated tokens of a batch of texts, with `CONTEXT_WINDOW` padding around each text.

    `starts` and `ends` are character offsets into the concatenated texts, and `owners` holds each
    token's text index. The lowercase words in `cues` are used as lexical features; all other words
    contribute only their shape.
    """

    def __init__(self, texts: pa.Array, dictionary: Dictionary, cues: pa.Array):
        data, byte_bounds = flatten_to_bytes(texts)
        self._codes = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_to_byte = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        self.text_starts = np.searchsorted(char_to_byte, byte_bounds)
        starts, ends = _token_bounds(self._codes, self.text_starts)
        split_offsets = char_to_byte[
            np.append(np.column_stack([starts, ends]), len(self._codes))
        ]
        encoded_tokens = (
            unflatten_bytes(data, split_offsets)
            .take(2 * np.arange(len(starts)))
            .dictionary_encode()
        )
        distinct_tokens = encoded_tokens.dictionary.view(pa.large_string())
        lowercased = pc.utf8_lower(distinct_tokens)
        token_ids = encoded_tokens.indices.to_numpy()

        first_tokens = np.searchsorted(starts, self.text_starts)
        gaps = np.append(starts > np.roll(ends, 1), False).astype(np.int64)
        gaps[np.searchsorted(starts, np.flatnonzero(self._codes == ord("\n")))] = (
            _AFTER_LINE
        )
        gaps[first_tokens] = _AFTER_LINE
        text_indices = np.repeat(np.arange(len(texts)), np.diff(first_tokens))
        padded_positions = np.arange(len(starts)) + CONTEXT_WINDOW * (text_indices + 1)

        def add_padding(values: np.ndarray) -> np.ndarray:
            padded = np.zeros(len(starts) + CONTEXT_WINDOW * (len(texts) + 1), np.int64)
            padded[padded_positions] = values
            return padded

        self.starts = add_padding(starts)
        self.ends = add_padding(ends)
        self.owners = add_padding(text_indices)
        self.room = add_padding(first_tokens[1:][text_indices] - np.arange(len(starts)))
        self._shapes = add_padding(
            _token_shapes(distinct_tokens, dictionary.classes_of(lowercased))[token_ids]
        )
        self._gaps = add_padding(gaps[:-1])
        cue_ids = add_padding(
            (_lookup_positions(lowercased, cues) % FEATURES_PER_TEMPLATE)[token_ids]
        )
        is_repeat = add_padding(
            (np.diff(token_ids, prepend=-1) == 0) & (gaps[:-1] == _AFTER_SPACE)
        )
        self.token_features = _extract_token_features(
            cue_ids, self._shapes, self._gaps, is_repeat
        )

    def span_features(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Compute span-level features, which a token-level tagger cannot represent."""
        first_shape = self._shapes[starts]
        last_shape = self._shapes[ends - 1]
        lengths = ends - starts
        shape_hash, coarse_hash, counts = (
            sums[ends] - sums[starts + 1] for sums in self._running_sums
        )
        inverse_powers = _powers(pow(_HASH_MULTIPLIER, -1, 2**64), len(self._shapes))[
            starts
        ]
        counts = (
            (counts + _build_span_count_table()[3 * first_shape])
            .view(np.uint8)
            .reshape(-1, 8)
        )
        n_at_signs, n_open_parens, n_close_parens, n_words, n_spaces, n_newlines = (
            counts.T[:6]
        )
        n_digits, card_code = self._digit_checks(
            self.starts[starts], self.ends[ends - 1]
        )
        return [
            _hash_features(first_shape, shape_hash * inverse_powers, card_code > 0),
            _hash_features(_COARSE_SHAPES[first_shape], coarse_hash * inverse_powers),
            _hash_features(np.minimum(n_digits, 35), card_code, n_words > 0),
            _hash_features(
                n_at_signs,
                n_open_parens == n_close_parens,
                n_words > 0,
                np.minimum(n_spaces, 7),
                n_newlines > 0,
            ),
            _hash_features(first_shape, last_shape, np.minimum(lengths, 5)),
        ]

    @cached_property
    def _running_sums(self) -> list[np.ndarray]:
        """Prefix sums for the rolling hashes of exact and coarse shapes, and for span counts."""
        exact = 3 * self._shapes + self._gaps
        coarse = 3 * _COARSE_SHAPES[self._shapes] + self._gaps
        powers = _powers(_HASH_MULTIPLIER, len(exact))
        terms = exact.view(np.uint64) * powers, coarse.view(np.uint64) * powers
        return [
            np.cumulative_sum(x, include_initial=True)
            for x in (*terms, _build_span_count_table()[exact])
        ]

    @cached_property
    def _luhn_sums(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Digit offsets, digit values, and Luhn prefix sums with even or odd positions doubled."""
        digit_offsets = np.flatnonzero(self._codes - np.uint32(ord("0")) < 10)
        digits = self._codes[digit_offsets].astype(np.int64) - ord("0")
        is_doubled = np.arange(len(digits)) % 2 == np.arange(2)[:, None]
        terms = np.where(is_doubled, 2 * digits - 9 * (digits > 4), digits)
        return (
            digit_offsets,
            np.append(digits, 0),
            np.cumulative_sum(terms, axis=1, include_initial=True),
        )

    def _digit_checks(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the digit count and card code for each character range.

        The card code is 1 + the leading digit if the digits form a valid card number, otherwise 0.
        """
        digit_offsets, digits, sums = self._luhn_sums
        start_idx = np.searchsorted(digit_offsets, starts)
        end_idx = np.searchsorted(digit_offsets, ends)
        passes_luhn = (
            sums[end_idx % 2, end_idx] - sums[end_idx % 2, start_idx]
        ) % 10 == 0
        is_card = (
            passes_luhn & (end_idx - start_idx >= 13) & (end_idx - start_idx <= 19)
        )
        return end_idx - start_idx, is_card * (1 + digits[start_idx])


def _token_bounds(
    code_points: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    char_classes = _build_character_class_table().take(code_points)
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = (char_classes[1:] != _WORD) | (char_classes[:-1] != _WORD)
    is_boundary[text_starts] = True
    is_non_space = char_classes != _SPACE
    return (
        np.flatnonzero(is_boundary[:-1] & is_non_space),
        np.flatnonzero(is_boundary[1:] & is_non_space) + 1,
    )


def _token_shapes(tokens: pa.Array, word_classes: np.ndarray) -> np.ndarray:
    def compute_mask(function_name: str) -> np.ndarray:
        return pc.call_function(function_name, [tokens]).to_numpy(zero_copy_only=False)

    lengths = pc.utf8_length(tokens).to_numpy()
    is_upper = compute_mask("utf8_is_upper")
    is_number = compute_mask("ascii_is_decimal")
    is_word = compute_mask("utf8_is_alpha")
    case = np.select(
        [compute_mask("utf8_is_lower"), compute_mask("utf8_is_title"), is_upper],
        [0, 1, 2],
        3,
    )
    exceeds_octet = (lengths == 3) & pc.greater(tokens, "255").to_numpy(
        zero_copy_only=False
    )
    choices = [
        (
            is_number,
            _NO_OCTET + np.minimum(lengths, _MAX_NUMBER_LENGTH) * ~exceeds_octet,
        ),
        (is_word & (lengths == 1), _LETTERS + is_upper),
        (is_word, _WORDS + 4 * case + word_classes),
        (lengths > 1, _MIXED + is_upper * (1 + (lengths > 14))),
    ]
    punctuation_ids = _lookup_positions(
        tokens, pa.array(list(_PUNCTUATION), pa.large_string())
    )
    return np.select(*zip(*choices), _ANY_SIGN + punctuation_ids)


def _extract_token_features(
    cue_ids: np.ndarray, shapes: np.ndarray, gaps: np.ndarray, is_repeat: np.ndarray
) -> FeatureTemplates:
    """Build token-level features from cue words, shapes and shape bigrams.

    A bigram encodes the exact or coarse shapes of a token and its predecessor, plus the gap between
    them. `is_repeat` marks tokens that repeat the previous token.
    """

    def shift(values: np.ndarray, *offsets: int) -> list[np.ndarray]:
        padded = np.pad(values, CONTEXT_WINDOW)
        return [padded[CONTEXT_WINDOW + offset :][: len(values)] for offset in offsets]

    def encode_bigrams(shape_ids: np.ndarray) -> np.ndarray:
        return (
            np.where(is_repeat, _N_SHAPES, np.roll(shape_ids, 1)) * 3 + gaps
        ) * _N_SHAPES + shape_ids

    bigrams = encode_bigrams(shapes)
    coarse_bigrams = encode_bigrams(_COARSE_SHAPES[shapes])
    shapes_with_gaps = 3 * shapes + gaps
    return FeatureTemplates(
        first=[
            *shift(cue_ids, 0, -1, -2),
            shapes,
            bigrams,
            *shift(coarse_bigrams, 0, -1),
        ],
        further=[cue_ids, shapes_with_gaps, bigrams, coarse_bigrams],
        last=[
            *shift(cue_ids, 0, 1, 2),
            shapes,
            *shift(bigrams, 1),
            *shift(coarse_bigrams, 1, 2),
        ],
    )


@cache
def _build_character_class_table() -> np.ndarray:
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    char_classes = np.where(np.strings.isalnum(characters), _WORD, _SIGN).astype(
        np.uint8
    )
    char_classes[np.strings.isspace(characters)] = _SPACE
    # Treat combining accents as word characters so they stay attached to their base letter.
    char_classes[0x300:0x370] = _WORD
    return char_classes


@cache
def _build_span_count_table() -> np.ndarray:
    """Map each (shape, gap) pair to its span count increments, packed as one byte per counter."""
    shapes, gaps = np.divmod(np.arange(3 * _N_SHAPES), 3)
    indicators = [shapes == _ANY_SIGN + 1 + _PUNCTUATION.index(char) for char in "@()"]
    indicators += [shapes < _NO_OCTET, gaps == _AFTER_SPACE, gaps == _AFTER_LINE]
    return np.pad(np.column_stack(indicators), [(0, 0), (0, 2)]).view(np.uint64).ravel()


def _powers(base: int, count: int) -> np.ndarray:
    return _power_table(base, count.bit_length())[:count]


@cache
def _power_table(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(2**bits, base, np.uint64))


def _lookup_positions(values: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Return the 1-based index of each value in `vocab`, or 0 if it is not found."""
    return pc.index_in(values, vocab).fill_null(-1).to_numpy() + 1


def _hash_features(*features: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(features[0]), np.uint64)
    for feature in features:
        hashes += feature.astype(np.uint64, copy=False)
        hashes *= _HASH_MULTIPLIER
    return (hashes // (2**64 // FEATURES_PER_TEMPLATE)).view(np.int64)
