"""Match words obfuscated with homoglyphs, leetspeak or invisible characters.

A digit, `@`, `$` or `!` may replace a letter, as in `1d10t`, or just be adjacent to a word, as in
`@idiot`. Text is therefore matched in two modes. In plain mode, these symbols separate words like
spaces. In leetspeak mode they count as letters, but can still act as word boundaries.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np

# Lowercase Cyrillic and Greek letters, mapped to the Latin letters they or their capitals resemble.
_CYRILLIC_HOMOGLYPHS = dict(zip("авеёіїјкмнорсѕтухԁһԛԝӏ", "abeeiijkmhopcstyxdhqwl"))
_GREEK_HOMOGLYPHS = dict(zip("αβεζηικμνορτυχω", "abeznikmvoptuxw"))
_LATIN_HOMOGLYPHS = dict(zip("ıɡɑł", "igal"))
HOMOGLYPHS = _CYRILLIC_HOMOGLYPHS | _GREEK_HOMOGLYPHS | _LATIN_HOMOGLYPHS
# The letters each leetspeak symbol can represent, most common first.
LEET_SUBSTITUTIONS = dict(
    zip("01345789@$!", ["o", "il", "e", "a", "s", "t", "b", "g", "a", "s", "i"])
)
LEET_SYMBOLS = b"0123456789@$!"
# Trailing wildcard that makes the last word of a phrase match as a prefix.
STEM_WILDCARD = "*"

_BEYOND_LATIN1_LETTERS = re.compile("[^\x00-\x7fß-öø-ÿ]")
_WORD_BOUNDARY_BYTES = b" " + LEET_SYMBOLS
_WORD_CHARS_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() or b in LEET_SYMBOLS else 32 for b in range(256)
)
_SYMBOLS_TO_SPACES_TABLE = bytes.maketrans(LEET_SYMBOLS, b" " * len(LEET_SYMBOLS))
_LEET_DECODE_TABLE = bytes(
    ord(LEET_SUBSTITUTIONS.get(chr(b), chr(b))[0]) for b in range(256)
)
# Letters that share a symbol are identical to the automaton and are disambiguated after a match.
_SKELETON_TABLE = _LEET_DECODE_TABLE.replace(b"l", b"i")


def fold_text(text: str) -> bytes:
    """Return the runs of letters and leetspeak symbols as UTF-8, joined and padded by one space.

    Normalizes case, width and style, removes invisible characters and maps homoglyphs to Latin.
    Accents are preserved because they distinguish words in many languages.
    """
    if text.isascii():
        text = text.lower()
    else:
        text = _BEYOND_LATIN1_LETTERS.sub(
            _normalize_character, unicodedata.normalize("NFKC", text).lower()
        )
    return b" ".join([b"", *text.encode().translate(_WORD_CHARS_TABLE).split(), b""])


def extract_word_variants(folded: bytes) -> set[bytes]:
    """Return the plain-mode words, plus the most common decoding of each leetspeak word."""
    plain_words = set(folded.translate(_SYMBOLS_TO_SPACES_TABLE).split())
    leet_words = (
        word for word in set(folded.split()) - plain_words if word.strip(LEET_SYMBOLS)
    )
    return plain_words | {
        word.rstrip(b"!").translate(_LEET_DECODE_TABLE) for word in leet_words
    }


class PhraseMatcher:
    """Finds `phrases` of one or more whole words in text normalized by `fold_text`."""

    def __init__(self, phrases: Sequence[str]):
        self._spellings = [fold_text(phrase).strip() for phrase in phrases]
        self._is_stem = [phrase.endswith(STEM_WILDCARD) for phrase in phrases]
        self._plain = _AhoCorasickMatcher(
            b" " + spelling + b" " * (not is_stem)
            for spelling, is_stem in zip(self._spellings, self._is_stem)
        )
        self._spelled = _AhoCorasickMatcher(
            spelling.translate(_SKELETON_TABLE) for spelling in self._spellings
        )

    def find(self, folded: bytes) -> set[tuple[int, int, int]]:
        """Return `(start, end, phrase_index)` for every plain or leetspeak match."""
        plain = folded.translate(_SYMBOLS_TO_SPACES_TABLE)
        if plain == folded:
            return set(self._plain_matches(plain))
        characters = np.frombuffer(plain, np.uint8)
        offsets = np.flatnonzero(
            np.append(True, (characters[1:] != 32) | (characters[:-1] != 32))
        )
        return {*self._spelled_matches(folded)} | {
            (int(offsets[start]), int(offsets[end - 1]) + 1, phrase_index)
            for start, end, phrase_index in self._plain_matches(
                characters[offsets].tobytes()
            )
        }

    def _plain_matches(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        for space_offset, phrase_index in self._plain.find(text):
            yield space_offset + 1, space_offset + 1 + len(
                self._spellings[phrase_index]
            ), phrase_index

    def _spelled_matches(self, folded: bytes) -> Iterator[tuple[int, int, int]]:
        for start, phrase_index in self._spelled.find(
            folded.translate(_SKELETON_TABLE)
        ):
            spelling = self._spellings[phrase_index]
            end = start + len(spelling)
            if (
                folded[start - 1] in _WORD_BOUNDARY_BYTES
                and (self._is_stem[phrase_index] or folded[end] in _WORD_BOUNDARY_BYTES)
                and all(
                    map(
                        _matches_leet_spelling,
                        folded[start:end].split(),
                        spelling.split(),
                    )
                )
            ):
                yield start, end, phrase_index


class _AhoCorasickMatcher:
    """An Aho-Corasick automaton over bytes. Blank patterns match nothing."""

    def __init__(self, patterns: Iterable[bytes]):
        self._automaton = ahocorasick.Automaton()
        for index, pattern in enumerate(patterns):
            if pattern.strip():
                key = pattern.decode("latin-1")
                self._automaton.add_word(
                    key, [*self._automaton.get(key, ()), (len(key), index)]
                )
        self._automaton.make_automaton()

    def find(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield the start offset and pattern index of each match."""
        if len(self._automaton):
            for last_offset, patterns in self._automaton.iter(text.decode("latin-1")):
                for length, index in patterns:
                    yield last_offset + 1 - length, index


def _matches_leet_spelling(written: bytes, word: bytes) -> bool:
    """Check whether `written` equals `word` or is a leetspeak spelling of it.

    Symbol-only tokens must match exactly, so numbers are never decoded as words.
    """
    pairs = zip(written.decode("latin-1"), word.decode("latin-1"))
    return written == word or (
        bool(written.strip(LEET_SYMBOLS))
        and all(a == b or b in LEET_SUBSTITUTIONS.get(a, "") for a, b in pairs)
    )


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return ""
    return HOMOGLYPHS.get(character, character) if category[0] in "LMN" else " "
